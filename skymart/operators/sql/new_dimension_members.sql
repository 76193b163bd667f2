SELECT 'date' AS dimension, CAST(DateKey AS VARCHAR) AS business_key, CAST(DateKey AS INTEGER) AS new_key FROM dim_date WHERE first_year = 2023
UNION ALL
SELECT 'airline', IATA_CODE, AirlineKey FROM dim_airline WHERE first_year = 2023
UNION ALL
SELECT 'airport', IATA_CODE, AirportKey FROM dim_airport WHERE first_year = 2023
