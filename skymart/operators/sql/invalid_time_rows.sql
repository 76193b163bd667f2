SELECT SourceYear, count(*) AS bad_count,
  list(FLIGHT_ID ORDER BY FLIGHT_ID)[1:10] AS first_ids
FROM staged WHERE DEPARTURE_TIME IS NULL
GROUP BY SourceYear
