-- Observations ingested from the reports.
WITH {{reports}}
SELECT * FROM observations
