SELECT SourceYear, FLIGHT_ID, YEAR, MONTH, DAY, AIRLINE, TAIL_NUMBER, ORIGIN_AIRPORT,
  DESTINATION_AIRPORT, DISTANCE, ARRIVAL_DELAY, DEPARTURE_DELAY, CANCELLED, DEPARTURE_TIME, CANCELLATION_REASON
FROM staged
ORDER BY SourceYear, FLIGHT_ID
LIMIT 100
