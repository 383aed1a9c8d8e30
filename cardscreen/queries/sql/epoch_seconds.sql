SELECT line_no, epoch(parsed_dt)::BIGINT AS epoch_seconds FROM parse_timestamps
