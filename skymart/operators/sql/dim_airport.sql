SELECT AirportKey, IATA_CODE, Airport, City, State FROM dim_airport
