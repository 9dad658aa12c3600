WITH {_card_usability}
SELECT file_id, sheet_no, sheet_name,
  CASE WHEN NOT has_header THEN 'no ''promo group'' header in rows and columns 1-29'
       WHEN NOT has_key THEN 'no key column' ELSE 'no usable rate' END AS reason
FROM usability
WHERE NOT (has_header AND has_key AND usable_rates > 0)
