-- Header cells of each export with role, standard name, indicator and year.
SELECT file_id, header_row, col_idx, header_text, role, std_name, indicator, year FROM headers
