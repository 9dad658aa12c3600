SELECT justification, count(*) AS count FROM ({_single_detail}) d GROUP BY justification ORDER BY justification
