SELECT 'extraction_' || promo_type AS "check", count(promotion_price) / count(*) AS observed,
       count(promotion_price) / count(*) > 0.8 AS passed
FROM ({_single_detail}) d
WHERE promo_type IN ('PO', '2F1', 'LAKSUE')
GROUP BY promo_type
