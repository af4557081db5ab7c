SELECT * FROM all_payments WHERE status = 'captured'
