SELECT * FROM card_member_next
