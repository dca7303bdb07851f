-- Measurement tables of files not rejected, as labelled UTC rows.
WITH {{reports}}
SELECT * FROM measurements
