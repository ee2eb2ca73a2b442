-- needs: customer_risk_profile, fact_account_daily_snapshot
SELECT s.customer_id, s.snapshot_date, s.account_id, s.arrears_days, s.ledger_balance, p.vulnerable_customer
FROM fact_account_daily_snapshot s
JOIN customer_risk_profile p ON p.customer_id = s.customer_id AND p.snapshot_date = s.snapshot_date
WHERE s.arrears_days > 0 AND p.hardship_active
