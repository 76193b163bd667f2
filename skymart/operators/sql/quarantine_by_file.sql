SELECT src_file, min(SourceYear) AS SourceYear, count(*) AS lines,
  count(*) FILTER (WHERE NOT parses) AS rejected,
  count(*) FILTER (WHERE parses AND (bad_airline OR bad_origin OR bad_destination)) AS orphaned,
  count(*) FILTER (WHERE parses AND NOT (bad_airline OR bad_origin OR bad_destination)) AS staged
FROM f_class GROUP BY src_file
