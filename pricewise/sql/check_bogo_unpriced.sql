SELECT 'bogo_unpriced' AS "check", CAST(count(promotion_price) AS DOUBLE) AS observed, count(promotion_price) = 0 AS passed
FROM ({_single_detail}) d
WHERE promo_type = 'BOGO'
HAVING count(*) > 0
