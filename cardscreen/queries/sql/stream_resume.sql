SELECT msg_partition, count(*) AS messages, max(seq) AS last_seq FROM pos_messages GROUP BY ALL
