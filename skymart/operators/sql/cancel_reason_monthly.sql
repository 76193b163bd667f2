SELECT d.Year, d.Month, f.CancelReason, count(*) AS cancelled
FROM facts f JOIN dim_date d ON f.DateKey = d.DateKey
WHERE f.CancelledFlag
GROUP BY d.Year, d.Month, f.CancelReason
