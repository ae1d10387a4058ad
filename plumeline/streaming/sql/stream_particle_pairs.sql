SELECT DISTINCT location, unit, ts, fine.value AS pm25, coarse.value AS pm10,
       pm25 / nullif(pm10, 0) AS fine_share, pm25 > pm10 AS implausible
FROM usable_messages fine JOIN usable_messages coarse USING (location, unit, ts)
WHERE fine.parameter = 'pm25' AND coarse.parameter = 'pm10'
