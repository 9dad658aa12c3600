-- Spreadsheets that are neither lock files nor earlier audit outputs, with their role.
input_files AS (
  SELECT file_id, folder, file_name, modified_at,
    CASE WHEN contains(lower(file_name), 'tpm') THEN 'export'
         WHEN contains(lower(file_name), 'fw rate card') THEN 'card' END AS role
  FROM workbook_files
  WHERE regexp_matches(file_name, '(?i)\.(xlsx|xlsb|xls)$') AND NOT starts_with(file_name, '~$')
    AND NOT starts_with(file_name, 'TPM_FW_Compliance_Output') AND NOT starts_with(file_name, 'FW_Compliance_')
)
