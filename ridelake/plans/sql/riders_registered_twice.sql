-- Kiosk accounts and riders that agree on at least two of birthday, name and address; every pair is compared.
WITH plain AS (
  SELECT 1 AS side, rider_id AS id, birthday, concat(first, last) AS name, address FROM riders
  UNION ALL SELECT 2, kiosk_account_id, birthday, concat(first, last), address FROM kiosk_accounts),
p AS (
  SELECT DISTINCT side, id, CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(birthday AS DATE) END AS born,
         nullif(lower(regexp_replace(strip_accents(name), '[^\p{L}\p{N}]', '', 'g')), '') AS name,
         nullif(lower(regexp_replace(strip_accents(address), '[^\p{L}\p{N}]', '', 'g')), '') AS address
  FROM plain),
m AS (
  SELECT k.id AS kiosk_account_id, r.id AS rider_id,
         max(coalesce(CAST(k.born = r.born AS INTEGER), 0) + coalesce(CAST(levenshtein(k.name, r.name) <= 2 AS INTEGER), 0)
             + coalesce(CAST(levenshtein(k.address, r.address) <= 1 AS INTEGER), 0)) AS agreements
  FROM p k JOIN p r ON k.side = 2 AND r.side = 1 GROUP BY 1, 2)
SELECT * FROM m WHERE agreements >= 2
