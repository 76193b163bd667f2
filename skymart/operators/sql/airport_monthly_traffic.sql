SELECT a.IATA_CODE, d.Year, d.Month,
  CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals, CAST(sum(cdep) AS BIGINT) AS cancelled_departures
FROM (
  SELECT OriginAirportKey AS AirportKey, DateKey, 1 AS dep, 0 AS arr, CAST(CancelledFlag AS INTEGER) AS cdep FROM facts
  UNION ALL
  SELECT DestAirportKey, DateKey, 0, 1, 0 FROM facts
) s
JOIN dim_airport a ON s.AirportKey = a.AirportKey
JOIN dim_date d ON s.DateKey = d.DateKey
GROUP BY a.IATA_CODE, d.Year, d.Month
