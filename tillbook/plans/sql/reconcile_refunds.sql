SELECT * FROM refund_findings
