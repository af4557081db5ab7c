SELECT * FROM all_payments
