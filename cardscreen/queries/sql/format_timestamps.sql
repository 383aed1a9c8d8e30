SELECT line_no, strftime(parsed_dt, '%Y-%m-%d %H:%M:%S') AS canonical_dt FROM parse_timestamps
