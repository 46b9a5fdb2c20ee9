SELECT * FROM customer_text
