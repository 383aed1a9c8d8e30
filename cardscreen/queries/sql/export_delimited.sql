SELECT array_to_string([
    coalesce(
        field.replace('\', '\134').replace(',', '\054').replace(chr(10), '\012')
             .replace(chr(13), '\015').replace(chr(65279), '\357\273\277'),
        '\N')
    FOR field IN [card_id, member_id, member_joining_dt, card_purchase_dt, country, city]
], ',') AS line_text
FROM card_member
