-- Daily extremes beside the median of the stations within 50 km, brought to the station's height.
WITH {{neighbours}}
SELECT * FROM checked
