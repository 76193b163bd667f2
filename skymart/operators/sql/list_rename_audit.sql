SELECT list, IATA_CODE, SourceYear, first_year, kept_name, listed_name FROM (
  SELECT 'carrier' AS list, c.IATA_CODE, c.SourceYear, f.SourceYear AS first_year, f.AIRLINE AS kept_name, c.AIRLINE AS listed_name,
    c.AIRLINE IS DISTINCT FROM f.AIRLINE AS changed
  FROM carriers c
  JOIN (SELECT * FROM carriers QUALIFY SourceYear = min(SourceYear) OVER (PARTITION BY IATA_CODE)) f ON f.IATA_CODE = c.IATA_CODE
  UNION ALL
  SELECT 'airport', a.IATA_CODE, a.SourceYear, f.SourceYear, f.AIRPORT, a.AIRPORT,
    a.AIRPORT IS DISTINCT FROM f.AIRPORT OR a.CITY IS DISTINCT FROM f.CITY OR a.STATE IS DISTINCT FROM f.STATE
  FROM airports a
  JOIN (SELECT * FROM airports QUALIFY SourceYear = min(SourceYear) OVER (PARTITION BY IATA_CODE)) f ON f.IATA_CODE = a.IATA_CODE
) v WHERE changed AND SourceYear <> first_year
