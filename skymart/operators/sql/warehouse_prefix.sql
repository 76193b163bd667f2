-- Shared CTEs for the reference SQL of the jobs (DuckDB dialect): current
-- delivery lines, staged lists and flights, and the warehouse built from the
-- source years 2015, 2022 and 2023.  Views carrier_lists, airport_lists and
-- flight_rows hold the raw tables.
WITH
c_cur AS (
  SELECT src_file, line_no, source_year, CASE WHEN IATA_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE IATA_CODE END AS IATA_CODE, CASE WHEN AIRLINE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE AIRLINE END AS AIRLINE
  FROM (SELECT DISTINCT src_file, line_no, source_year, IATA_CODE, AIRLINE FROM carrier_lists
        QUALIFY received_at = max(received_at) OVER (PARTITION BY src_file))
),
c_kept AS (
  SELECT * FROM c_cur
  WHERE IATA_CODE IS NOT NULL AND length(IATA_CODE) <= 10 AND coalesce(length(AIRLINE), 0) <= 100
),
c_failed AS (SELECT DISTINCT source_year FROM c_kept GROUP BY source_year, IATA_CODE HAVING count(*) > 1),
carriers AS (
  SELECT source_year AS SourceYear, IATA_CODE, AIRLINE FROM c_kept
  WHERE source_year NOT IN (SELECT source_year FROM c_failed)
),
a_cur AS (
  SELECT src_file, line_no, source_year, CASE WHEN IATA_CODE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE IATA_CODE END AS IATA_CODE, CASE WHEN AIRPORT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE AIRPORT END AS AIRPORT, CASE WHEN CITY IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CITY END AS CITY, CASE WHEN STATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE STATE END AS STATE
  FROM (SELECT DISTINCT src_file, line_no, source_year, IATA_CODE, AIRPORT, CITY, STATE FROM airport_lists
        QUALIFY received_at = max(received_at) OVER (PARTITION BY src_file))
),
a_kept AS (
  SELECT * FROM a_cur
  WHERE IATA_CODE IS NOT NULL AND length(IATA_CODE) <= 10 AND coalesce(length(AIRPORT), 0) <= 100
    AND coalesce(length(CITY), 0) <= 50 AND coalesce(length(STATE), 0) <= 50
),
a_failed AS (SELECT DISTINCT source_year FROM a_kept GROUP BY source_year, IATA_CODE HAVING count(*) > 1),
airports AS (
  SELECT source_year AS SourceYear, IATA_CODE, AIRPORT, CITY, STATE FROM a_kept
  WHERE source_year NOT IN (SELECT source_year FROM a_failed)
),
f_cur AS (
  SELECT DISTINCT * EXCLUDE (received_at), received_at FROM flight_rows
  QUALIFY received_at = max(received_at) OVER (PARTITION BY src_file)
),
f_fields AS (
  SELECT src_file, line_no, received_at, source_year AS SourceYear,
    CASE WHEN YEAR IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE YEAR END AS YEAR,
    CASE WHEN MONTH IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE MONTH END AS MONTH,
    CASE WHEN DAY IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DAY END AS DAY,
    CASE WHEN AIRLINE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE AIRLINE END AS AIRLINE,
    CASE WHEN TAIL_NUMBER IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE TAIL_NUMBER END AS TAIL_NUMBER,
    CASE WHEN ORIGIN_AIRPORT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ORIGIN_AIRPORT END AS ORIGIN_AIRPORT,
    CASE WHEN DESTINATION_AIRPORT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DESTINATION_AIRPORT END AS DESTINATION_AIRPORT,
    CASE WHEN DISTANCE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DISTANCE END AS DISTANCE,
    CASE WHEN ARRIVAL_DELAY IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ARRIVAL_DELAY END AS ARRIVAL_DELAY,
    CASE WHEN DEPARTURE_DELAY IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DEPARTURE_DELAY END AS DEPARTURE_DELAY,
    CASE WHEN DEPARTURE_TIME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE DEPARTURE_TIME END AS DEPARTURE_TIME,
    CASE WHEN CANCELLED IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CANCELLED END AS CANCELLED,
    CASE WHEN CANCELLATION_REASON IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CANCELLATION_REASON END AS CANCELLATION_REASON
  FROM f_cur
  WHERE __LINE_FILTER__
),
f_class AS (
  SELECT *,
    coalesce((regexp_full_match(YEAR, '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_replace(YEAR, '\.0*$', '') AS BIGINT) BETWEEN -2147483648 AND 2147483647) AND (regexp_full_match(MONTH, '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_replace(MONTH, '\.0*$', '') AS BIGINT) BETWEEN -2147483648 AND 2147483647 AND TRY_CAST(regexp_replace(MONTH, '\.0*$', '') AS BIGINT) BETWEEN 0 AND 99) AND (regexp_full_match(DAY, '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_replace(DAY, '\.0*$', '') AS BIGINT) BETWEEN -2147483648 AND 2147483647 AND TRY_CAST(regexp_replace(DAY, '\.0*$', '') AS BIGINT) BETWEEN 0 AND 99) AND (DISTANCE IS NULL OR (regexp_full_match(DISTANCE, '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_replace(DISTANCE, '\.0*$', '') AS BIGINT) BETWEEN -2147483648 AND 2147483647)) AND (ARRIVAL_DELAY IS NULL OR (regexp_full_match(ARRIVAL_DELAY, '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_replace(ARRIVAL_DELAY, '\.0*$', '') AS BIGINT) BETWEEN -2147483648 AND 2147483647)) AND (DEPARTURE_DELAY IS NULL OR (regexp_full_match(DEPARTURE_DELAY, '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_replace(DEPARTURE_DELAY, '\.0*$', '') AS BIGINT) BETWEEN -2147483648 AND 2147483647)) AND (CANCELLED IS NULL OR CANCELLED IN ('0', '1', '0.0', '1.0') OR lower(CANCELLED) IN ('true', 'false')) AND (TAIL_NUMBER IS NULL OR length(TAIL_NUMBER) <= 20) AND (CANCELLATION_REASON IS NULL OR length(CANCELLATION_REASON) <= 50), FALSE) AS parses,
    (AIRLINE IS NULL OR NOT EXISTS (SELECT 1 FROM carriers c WHERE c.SourceYear = f.SourceYear AND c.IATA_CODE = f.AIRLINE)) AS bad_airline,
    (ORIGIN_AIRPORT IS NULL OR NOT EXISTS (SELECT 1 FROM airports a WHERE a.SourceYear = f.SourceYear AND a.IATA_CODE = f.ORIGIN_AIRPORT)) AS bad_origin,
    (DESTINATION_AIRPORT IS NULL OR NOT EXISTS (SELECT 1 FROM airports a WHERE a.SourceYear = f.SourceYear AND a.IATA_CODE = f.DESTINATION_AIRPORT)) AS bad_destination
  FROM f_fields f
),
f_staged AS (
  SELECT src_file, line_no, SourceYear, DEPARTURE_TIME AS time_text,
    CASE WHEN regexp_full_match(YEAR, '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_replace(YEAR, '\.0*$', '') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(regexp_replace(YEAR, '\.0*$', '') AS BIGINT) AS INTEGER) END AS YEAR, CASE WHEN regexp_full_match(MONTH, '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_replace(MONTH, '\.0*$', '') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(regexp_replace(MONTH, '\.0*$', '') AS BIGINT) AS INTEGER) END AS MONTH, CASE WHEN regexp_full_match(DAY, '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_replace(DAY, '\.0*$', '') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(regexp_replace(DAY, '\.0*$', '') AS BIGINT) AS INTEGER) END AS DAY,
    AIRLINE, TAIL_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT,
    CASE WHEN regexp_full_match(DISTANCE, '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_replace(DISTANCE, '\.0*$', '') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(regexp_replace(DISTANCE, '\.0*$', '') AS BIGINT) AS INTEGER) END AS DISTANCE, CASE WHEN regexp_full_match(ARRIVAL_DELAY, '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_replace(ARRIVAL_DELAY, '\.0*$', '') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(regexp_replace(ARRIVAL_DELAY, '\.0*$', '') AS BIGINT) AS INTEGER) END AS ARRIVAL_DELAY, CASE WHEN regexp_full_match(DEPARTURE_DELAY, '[+-]?[0-9]+(\.0*)?') AND TRY_CAST(regexp_replace(DEPARTURE_DELAY, '\.0*$', '') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(regexp_replace(DEPARTURE_DELAY, '\.0*$', '') AS BIGINT) AS INTEGER) END AS DEPARTURE_DELAY,
    CASE WHEN CANCELLED IN ('1', '1.0') OR lower(CANCELLED) = 'true' THEN TRUE
         WHEN CANCELLED IN ('0', '0.0') OR lower(CANCELLED) = 'false' THEN FALSE END AS CANCELLED,
    CASE WHEN regexp_full_match(DEPARTURE_TIME, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN DEPARTURE_TIME END AS DEPARTURE_TIME,
    CANCELLATION_REASON
  FROM f_class
  WHERE parses AND NOT bad_airline AND NOT bad_origin AND NOT bad_destination
),
staged AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY SourceYear ORDER BY src_file, line_no) AS BIGINT) AS FLIGHT_ID
  FROM f_staged
),
al_first AS (SELECT IATA_CODE, min(SourceYear) AS first_year FROM carriers WHERE SourceYear IN (2015, 2022, 2023) GROUP BY IATA_CODE),
dim_airline AS (
  SELECT CAST(row_number() OVER (ORDER BY f.first_year, f.IATA_CODE) AS INTEGER) AS AirlineKey,
         f.IATA_CODE, c.AIRLINE AS Airline, f.first_year
  FROM al_first f JOIN carriers c ON c.IATA_CODE = f.IATA_CODE AND c.SourceYear = f.first_year
),
ap_first AS (SELECT IATA_CODE, min(SourceYear) AS first_year FROM airports WHERE SourceYear IN (2015, 2022, 2023) GROUP BY IATA_CODE),
dim_airport AS (
  SELECT CAST(row_number() OVER (ORDER BY f.first_year, f.IATA_CODE) AS INTEGER) AS AirportKey,
         f.IATA_CODE, a.AIRPORT AS Airport, a.CITY AS City, a.STATE AS State, f.first_year
  FROM ap_first f JOIN airports a ON a.IATA_CODE = f.IATA_CODE AND a.SourceYear = f.first_year
),
wh_staged AS (SELECT * FROM staged WHERE SourceYear IN (2015, 2022, 2023)),
dim_date AS (
  SELECT CAST(YEAR AS BIGINT) * 10000 + MONTH * 100 + DAY AS DateKey, YEAR AS Year, MONTH AS Month, DAY AS Day,
         min(SourceYear) AS first_year
  FROM wh_staged GROUP BY ALL
),
facts AS (
  SELECT CAST(row_number() OVER (ORDER BY s.SourceYear, s.FLIGHT_ID) AS BIGINT) AS FlightID,
    s.SourceYear,
    CAST(CAST(s.YEAR AS BIGINT) * 10000 + s.MONTH * 100 + s.DAY AS INTEGER) AS DateKey,
    al.AirlineKey, o.AirportKey AS OriginAirportKey, d.AirportKey AS DestAirportKey,
    s.DISTANCE AS Distance, s.ARRIVAL_DELAY AS ArrivalDelay, s.DEPARTURE_DELAY AS DepartureDelay,
    coalesce(s.CANCELLED, FALSE) AS CancelledFlag,
    s.DEPARTURE_TIME || '.0000000' AS DepartureTime,
    s.CANCELLATION_REASON AS CancelReason
  FROM wh_staged s
  JOIN dim_airline al ON al.IATA_CODE = s.AIRLINE
  JOIN dim_airport o ON o.IATA_CODE = s.ORIGIN_AIRPORT
  JOIN dim_airport d ON d.IATA_CODE = s.DESTINATION_AIRPORT
)
