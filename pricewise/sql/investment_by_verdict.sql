SELECT *, on_card + off_card + not_judged AS total,
  CASE WHEN on_card + off_card + not_judged <> 0 THEN off_card / (on_card + off_card + not_judged) END AS off_card_share
FROM (
  SELECT d.customer, d.quarter_year,
    coalesce(round(sum(l.investment) FILTER (d.justification = 'Comply'), 6), 0) AS on_card,
    coalesce(round(sum(l.investment) FILTER (d.justification = 'Not Comply'), 6), 0) AS off_card,
    coalesce(round(sum(l.investment) FILTER (d.justification NOT IN ('Comply', 'Not Comply')), 6), 0) AS not_judged
  FROM ({_all_quarters_detail}) d
  LEFT JOIN (SELECT DISTINCT file_id, row_no, investment FROM promo_lines WHERE NOT isnan(investment)) l USING (file_id, row_no)
  GROUP BY d.customer, d.quarter_year)
