SELECT SourceYear, count(*) * CASE WHEN SourceYear = 2022 THEN 2 ELSE 1 END AS facts FROM facts GROUP BY SourceYear
