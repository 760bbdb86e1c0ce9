-- uses: build_fraud_report
SELECT * EXCLUDE (report_dt) FROM build_fraud_report
