WITH {_input_files},
folder AS (SELECT folder FROM input_files WHERE role = 'export' ORDER BY modified_at DESC, file_id LIMIT 1)
SELECT file_id, file_name, role, modified_at,
  row_number() OVER (ORDER BY modified_at DESC, file_id) AS recency
FROM input_files WHERE folder = (SELECT folder FROM folder)
