SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, sum(n) AS flights,
  list(DISTANCE ORDER BY DISTANCE) FILTER (WHERE DISTANCE IS NOT NULL) AS distances,
  arg_max(DISTANCE, (n, -DISTANCE)) FILTER (WHERE DISTANCE IS NOT NULL) AS usual
FROM (SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, DISTANCE, count(*) AS n FROM staged GROUP BY 1, 2, 3) p
GROUP BY 1, 2
HAVING count(DISTANCE) >= 2
