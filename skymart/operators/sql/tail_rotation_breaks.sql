SELECT TAIL_NUMBER, YEAR, MONTH, DAY, leg, prev_destination, origin FROM (
  SELECT TAIL_NUMBER, YEAR, MONTH, DAY,
    CAST(row_number() OVER w AS INTEGER) AS leg,
    lag(DESTINATION_AIRPORT) OVER w AS prev_destination,
    ORIGIN_AIRPORT AS origin
  FROM staged
  WHERE TAIL_NUMBER IS NOT NULL AND DEPARTURE_TIME IS NOT NULL AND NOT coalesce(CANCELLED, FALSE)
  WINDOW w AS (PARTITION BY TAIL_NUMBER, YEAR, MONTH, DAY ORDER BY DEPARTURE_TIME, SourceYear, FLIGHT_ID)
) l
WHERE leg >= 2 AND (origin IS NULL OR prev_destination IS NULL OR origin <> prev_destination)
