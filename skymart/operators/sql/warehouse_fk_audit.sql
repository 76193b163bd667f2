SELECT fk, key_value, facts FROM (
  SELECT 'DateKey' AS fk, DateKey AS key_value, count(*) AS facts FROM facts
  WHERE DateKey IS NOT NULL AND DateKey NOT IN (SELECT DateKey FROM dim_date) GROUP BY 1, 2
  UNION ALL
  SELECT 'AirlineKey', AirlineKey, count(*) FROM facts
  WHERE AirlineKey IS NOT NULL AND AirlineKey NOT IN (SELECT AirlineKey FROM dim_airline) GROUP BY 1, 2
  UNION ALL
  SELECT 'OriginAirportKey', OriginAirportKey, count(*) FROM facts
  WHERE OriginAirportKey IS NOT NULL AND OriginAirportKey NOT IN (SELECT AirportKey FROM dim_airport) GROUP BY 1, 2
  UNION ALL
  SELECT 'DestAirportKey', DestAirportKey, count(*) FROM facts
  WHERE DestAirportKey IS NOT NULL AND DestAirportKey NOT IN (SELECT AirportKey FROM dim_airport) GROUP BY 1, 2
) v
