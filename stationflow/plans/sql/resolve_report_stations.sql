-- Report stations resolved to catalogue stations.
WITH {{reports}}
SELECT * FROM resolved
