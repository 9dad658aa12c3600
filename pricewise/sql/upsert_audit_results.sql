SELECT 'by_period' AS profile, file_id, row_no, justification, rate_number, final_rsp,
       TIMESTAMP '2026-02-01 00:00:00' AS run_at
FROM ({_period_detail}) d
