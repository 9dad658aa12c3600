WITH {_mechanic_index}
SELECT pg AS product_group, promo_type, period, rates FROM midx
