-- Labelled blocks checked against their payload windows.
WITH {{reports}}
SELECT task, block, name, variable, n_rows, first_start, last_stop, kept FROM coverage
