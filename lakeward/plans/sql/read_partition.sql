SELECT * FROM change_feed WHERE topic = 'cust_info' AND partition_id = 0
