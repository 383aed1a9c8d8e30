SELECT card_id, postcode, transaction_dt FROM stream_position_update
