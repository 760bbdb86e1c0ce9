-- uses: fraud_findings
SELECT * FROM fraud_findings WHERE event_type = '2'
