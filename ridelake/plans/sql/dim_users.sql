-- gold_users.
SELECT * FROM gold_users
