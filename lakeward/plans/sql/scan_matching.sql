SELECT * FROM cust_info WHERE id_type = 'PASSPORT' AND cust_level = 3 AND is_active
