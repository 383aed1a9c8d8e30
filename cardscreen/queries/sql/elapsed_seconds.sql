SELECT seq, abs(date_diff('second', last_dt, transaction_dt)) AS seconds
FROM decode_messages JOIN lookup_last_position USING (seq)
