SELECT SourceYear, FLIGHT_ID, YEAR, MONTH, DAY FROM staged WHERE YEAR <> SourceYear
