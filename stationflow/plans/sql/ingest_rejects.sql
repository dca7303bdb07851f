-- Files and blocks the ingest leaves out, with the reason.
WITH {{reports}}
SELECT * FROM rejects
