SELECT CAST(substr(DepartureTime, 1, 2) AS INTEGER) AS hour, count(*) AS flights,
  CAST(sum(DepartureDelay) // nullif(count(DepartureDelay), 0) AS INTEGER) AS avg_departure_delay,
  CAST(sum(ArrivalDelay) // nullif(count(ArrivalDelay), 0) AS INTEGER) AS avg_arrival_delay
FROM facts WHERE DepartureTime IS NOT NULL
GROUP BY 1
