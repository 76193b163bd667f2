SELECT y AS SourceYear, CASE WHEN n IS NULL THEN 'skipped' ELSE 'loaded' END AS status, n AS rows
FROM (VALUES (2015), (2019), (2022), (2023)) req(y)
LEFT JOIN (SELECT SourceYear, count(*) AS n FROM staged GROUP BY 1) c ON c.SourceYear = req.y
