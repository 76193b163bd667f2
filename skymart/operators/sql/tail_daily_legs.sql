SELECT TAIL_NUMBER, YEAR, MONTH, DAY, count(*) AS legs,
  count(*) FILTER (WHERE CANCELLED) AS cancelled_legs,
  CAST(count(DISTINCT AIRLINE) AS INTEGER) AS carriers,
  CAST(sum(DISTANCE) AS BIGINT) AS total_distance
FROM staged WHERE TAIL_NUMBER IS NOT NULL
GROUP BY 1, 2, 3, 4
