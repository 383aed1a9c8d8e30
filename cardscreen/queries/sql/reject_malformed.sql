SELECT seq, reject_reason FROM inspected_messages
