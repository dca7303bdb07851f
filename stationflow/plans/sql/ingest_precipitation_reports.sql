-- Precipitation observations ingested from the reports.
WITH {{precipitation}}
SELECT * FROM rain
