SELECT * EXCLUDE (precedence) FROM complete_customer_records WHERE precedence = 1
