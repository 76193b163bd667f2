SELECT src_file, line_no, received_at, count(*) AS copies
FROM flight_rows GROUP BY 1, 2, 3 HAVING count(*) > 1
