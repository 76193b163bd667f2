SELECT SourceYear, fk, code, count(*) AS lines FROM (
  SELECT SourceYear, 'AIRLINE' AS fk, AIRLINE AS code FROM f_class WHERE bad_airline AND AIRLINE IS NOT NULL
  UNION ALL
  SELECT SourceYear, 'ORIGIN_AIRPORT', ORIGIN_AIRPORT FROM f_class WHERE bad_origin AND ORIGIN_AIRPORT IS NOT NULL
  UNION ALL
  SELECT SourceYear, 'DESTINATION_AIRPORT', DESTINATION_AIRPORT FROM f_class WHERE bad_destination AND DESTINATION_AIRPORT IS NOT NULL
) v GROUP BY 1, 2, 3
