SELECT SourceYear, IATA_CODE, AIRLINE FROM carriers
