SELECT Airport, CAST(count(*) AS INTEGER) AS n_codes, list(IATA_CODE ORDER BY IATA_CODE) AS codes,
  coalesce(list(DISTINCT State ORDER BY State) FILTER (WHERE State IS NOT NULL), []) AS states,
  count(DISTINCT State) = 1 AND count(State) = count(*) AS same_state
FROM dim_airport WHERE Airport IS NOT NULL
GROUP BY Airport HAVING count(*) >= 2
