SELECT * FROM raw_purchases WHERE received_on = (SELECT max(received_on) FROM raw_purchases)
