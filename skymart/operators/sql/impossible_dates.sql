SELECT SourceYear, FLIGHT_ID, YEAR, MONTH, DAY, CAST(CAST(YEAR AS BIGINT) * 10000 + MONTH * 100 + DAY AS INTEGER) AS DateKey
FROM staged
WHERE MONTH NOT BETWEEN 1 AND 12
   OR DAY < 1
   OR DAY > CASE WHEN MONTH = 2 THEN CASE WHEN (YEAR % 4 = 0 AND YEAR % 100 <> 0) OR YEAR % 400 = 0 THEN 29 ELSE 28 END
                 WHEN MONTH IN (4, 6, 9, 11) THEN 30 ELSE 31 END
