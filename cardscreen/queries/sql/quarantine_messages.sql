SELECT seq, msg_value, reject_reason FROM inspected_messages WHERE reject_reason IS NOT NULL
