WITH {_valid_lines},
running AS (
  SELECT file_id, row_no, customer, pg AS product_group, listed AS price,
         CAST(instore_start AS DATE) AS first, CAST(instore_end AS DATE) AS last
  FROM vlines_featured WHERE customer IS NOT NULL AND pg <> '' AND listed > 0 AND instore_end::DATE >= instore_start::DATE
),
days AS (
  SELECT customer, product_group, d::DATE AS day
  FROM (SELECT *, unnest(generate_series(first, last, INTERVAL 1 DAY)) AS d FROM running)
  GROUP BY ALL HAVING max(price) - min(price) > 0.5
),
stretches AS (
  SELECT customer, product_group, min(day) AS from_day, max(day) AS to_day
  FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY customer, product_group ORDER BY day) AS INTEGER) AS island FROM days)
  GROUP BY customer, product_group, island
)
SELECT s.customer, s.product_group, from_day, to_day, count(*) AS lines, min(price) AS lowest, max(price) AS highest
FROM stretches s JOIN running r
  ON r.customer = s.customer AND r.product_group = s.product_group AND first <= to_day AND last >= from_day
GROUP BY ALL
