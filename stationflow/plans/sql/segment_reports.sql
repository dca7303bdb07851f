-- Report files cut into blocks with their roles.
WITH {{reports}}
SELECT file_name, task, block, role, CAST(len(lines) AS INTEGER) AS n_lines, lines[1] AS first_line FROM blocks
