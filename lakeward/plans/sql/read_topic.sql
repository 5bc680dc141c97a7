SELECT * FROM change_feed WHERE topic = 'cust_info'
