-- Station tables of files not rejected, as typed rows.
WITH {{reports}}
SELECT * FROM listed
