SELECT * FROM score_stream
