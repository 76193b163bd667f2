SELECT list, SourceYear, IATA_CODE, lines FROM (
  SELECT 'carrier' AS list, source_year AS SourceYear, IATA_CODE, count(*) AS lines FROM c_cur GROUP BY 2, 3
  UNION ALL
  SELECT 'airport', source_year, IATA_CODE, count(*) FROM a_cur GROUP BY 2, 3
) v WHERE IATA_CODE IS NULL OR lines > 1
