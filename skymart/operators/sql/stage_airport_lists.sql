SELECT SourceYear, IATA_CODE, AIRPORT, CITY, STATE FROM airports
