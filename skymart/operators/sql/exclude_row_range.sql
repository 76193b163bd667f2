-- line_filter: NOT (src_file = 'flights/2023/07/flights_2023_07_000.csv' AND line_no >= 100 AND line_no < 111)
SELECT SourceYear, FLIGHT_ID, YEAR, MONTH, DAY, AIRLINE, TAIL_NUMBER, ORIGIN_AIRPORT,
  DESTINATION_AIRPORT, DISTANCE, ARRIVAL_DELAY, DEPARTURE_DELAY, CANCELLED, DEPARTURE_TIME, CANCELLATION_REASON
FROM staged
