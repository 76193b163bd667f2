SELECT src_file, received_at,
  CAST(floor(epoch(received_at - (make_timestamp(y, m, 1, 0, 0, 0) + INTERVAL 1 MONTH)) / 86400) AS INTEGER) AS days_late,
  lines
FROM (
  SELECT src_file, received_at, count(DISTINCT line_no) AS lines,
    CAST(regexp_extract(src_file, 'flights/([0-9]{4})/([0-9]{2})/', 1) AS INTEGER) AS y,
    CAST(regexp_extract(src_file, 'flights/([0-9]{4})/([0-9]{2})/', 2) AS INTEGER) AS m
  FROM flight_rows
  WHERE regexp_matches(src_file, 'flights/([0-9]{4})/([0-9]{2})/')
  GROUP BY 1, 2
) d
WHERE m BETWEEN 1 AND 12
  AND floor(epoch(received_at - (make_timestamp(y, m, 1, 0, 0, 0) + INTERVAL 1 MONTH)) / 86400) >= 14
