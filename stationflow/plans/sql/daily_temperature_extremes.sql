-- Lowest and highest temperature per station and day, with the seconds that the values' intervals cover.
WITH {{daily}}
SELECT * FROM daily
