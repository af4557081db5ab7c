SELECT * FROM linked_payments WHERE status = 'captured'
