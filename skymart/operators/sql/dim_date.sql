SELECT CAST(DateKey AS INTEGER) AS DateKey, Year, Month, Day FROM dim_date
