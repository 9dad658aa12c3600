SELECT d.file_id, d.row_no, p.promo_id, p.sales_org, p.category, p.customer, p.brand, p.product_group, p.instore_start,
  p.instore_end, p.description,
  CASE WHEN list_contains(f.header, 'RSP Promo') THEN p.rsp_promo ELSE p.wprm END AS rsp_promo,
  CASE WHEN list_contains(f.header, 'RSP Promo') THEN p.wprm END AS wprm,
  p.investment, p.planned_units, p.actual_units, p.funding_type, p.promo_status, p.store_cluster,
  d.promo_type, d.final_rsp, d.duration_days, d.period, d.quarter_year, d.rate_number, d.justification
FROM ({_period_detail}) d
JOIN (SELECT DISTINCT * EXCLUDE (loaded_at) FROM promo_lines) p USING (file_id, row_no)
JOIN workbook_files f USING (file_id)
