SELECT a.Airline, CAST(floor(f.ArrivalDelay / 15) * 15 AS INTEGER) AS bucket, count(*) AS flights
FROM facts f JOIN dim_airline a ON f.AirlineKey = a.AirlineKey
WHERE f.ArrivalDelay IS NOT NULL
GROUP BY 1, 2
