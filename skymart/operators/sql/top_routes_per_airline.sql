SELECT IATA_CODE, CAST(rank AS INTEGER) AS rank, origin_code, dest_code, flights FROM (
  SELECT a.IATA_CODE, o.IATA_CODE AS origin_code, d.IATA_CODE AS dest_code, count(*) AS flights,
    row_number() OVER (PARTITION BY a.IATA_CODE ORDER BY count(*) DESC, o.IATA_CODE, d.IATA_CODE) AS rank
  FROM facts f
  JOIN dim_airline a ON f.AirlineKey = a.AirlineKey
  JOIN dim_airport o ON f.OriginAirportKey = o.AirportKey
  JOIN dim_airport d ON f.DestAirportKey = d.AirportKey
  GROUP BY 1, 2, 3
) r WHERE rank <= 5
