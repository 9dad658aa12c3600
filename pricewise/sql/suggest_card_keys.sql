WITH {_manual_keys},
missing AS (
  SELECT pg, count(*) AS lines, regexp_replace(upper(pg), '[\s\x{00A0}]+', ' ', 'g') AS form
  FROM vlines_featured WHERE pg IS NOT NULL AND pg NOT IN (SELECT pg FROM keys_b) GROUP BY pg
),
near AS (
  SELECT m.pg, k.pg AS key, levenshtein(m.form, regexp_replace(upper(k.pg), '[\s\x{00A0}]+', ' ', 'g')) AS distance
  FROM missing m, (SELECT DISTINCT pg FROM keys_b) k
)
SELECT m.pg AS product_group, m.lines, n.key AS suggestion, CAST(n.distance AS INTEGER) AS distance
FROM missing m LEFT JOIN (
  SELECT * FROM near WHERE distance <= 2 QUALIFY row_number() OVER (PARTITION BY pg ORDER BY distance, key) = 1) n USING (pg)
