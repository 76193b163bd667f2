SELECT AirlineKey, IATA_CODE, Airline FROM dim_airline
