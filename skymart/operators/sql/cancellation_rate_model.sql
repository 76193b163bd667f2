SELECT al.IATA_CODE AS airline_code, o.IATA_CODE AS origin_code, d.Month AS month,
  count(*) AS flights, count(*) FILTER (WHERE f.CancelledFlag) AS cancelled,
  (count(*) FILTER (WHERE f.CancelledFlag) + 1) / (count(*) + 2) AS p
FROM facts f
JOIN dim_airline al ON f.AirlineKey = al.AirlineKey
JOIN dim_airport o ON f.OriginAirportKey = o.AirportKey
JOIN dim_date d ON f.DateKey = d.DateKey
WHERE f.SourceYear IN (2015, 2022)
GROUP BY 1, 2, 3
