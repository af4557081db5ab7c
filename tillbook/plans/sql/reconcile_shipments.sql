SELECT * FROM shipment_findings
