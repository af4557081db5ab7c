SELECT * FROM settlement_findings
