WITH {_period_index}
SELECT pg AS product_group, period, rates FROM idx
