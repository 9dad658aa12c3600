WITH {_valid_lines}
SELECT file_id, row_no, listed AS listed_only, description_first, positive_first FROM vlines_featured
