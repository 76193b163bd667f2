SELECT SourceYear, count(*) AS facts FROM facts GROUP BY SourceYear
