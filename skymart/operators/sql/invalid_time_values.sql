SELECT SourceYear, sum(n) AS bad_count, list(time_text ORDER BY first_pos)[1:10] AS first_values FROM (
  SELECT SourceYear, time_text, count(*) AS n, min((src_file, line_no)) AS first_pos
  FROM staged WHERE DEPARTURE_TIME IS NULL
  GROUP BY SourceYear, time_text
) v GROUP BY SourceYear
