SELECT * FROM store_current
