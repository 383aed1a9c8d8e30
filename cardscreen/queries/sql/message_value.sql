SELECT seq, msg_value FROM pos_messages
