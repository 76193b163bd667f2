SELECT src_file, line_no, SourceYear, AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT, bad_airline, bad_origin, bad_destination
FROM f_class WHERE bad_airline OR bad_origin OR bad_destination
