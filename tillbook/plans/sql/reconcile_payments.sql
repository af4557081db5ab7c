SELECT * FROM payment_findings
