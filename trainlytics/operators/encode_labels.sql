SELECT * FROM label_codes
