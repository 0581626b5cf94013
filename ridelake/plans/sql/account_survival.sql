-- Share of accounts that outlast each age at which one closed; open accounts are observed until 2023-01-01.
WITH a AS (
  SELECT is_member, DATE '1970-01-01' + CAST(start_date_id // 86400 AS INTEGER) AS opened,
         DATE '1970-01-01' + CAST(end_date_id // 86400 AS INTEGER) AS closes
  FROM profile WHERE start_date_id IS NOT NULL),
b AS (
  SELECT is_member, closes IS NOT NULL AND closes <= DATE '2023-01-01' AS closed,
         CAST(CASE WHEN closes <= DATE '2023-01-01' THEN closes ELSE DATE '2023-01-01' END - opened AS INTEGER) AS days
  FROM a),
c AS (
  SELECT x.is_member, x.days, (SELECT count(*) FROM b y WHERE y.is_member IS NOT DISTINCT FROM x.is_member AND y.days >= x.days) AS at_risk,
         count(*) AS closed
  FROM b x WHERE x.closed AND x.days >= 0 GROUP BY 1, 2)
SELECT c.*, (SELECT product(1 - d.closed / d.at_risk) FROM c d WHERE d.is_member IS NOT DISTINCT FROM c.is_member AND d.days <= c.days) AS survival
FROM c
