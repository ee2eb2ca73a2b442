-- needs: fact_account_daily_snapshot, dim_customers
SELECT s.snapshot_date, s.customer_id, s.account_id, s.account_type, s.currency_code, s.ledger_balance, s.available_balance
FROM fact_account_daily_snapshot s
WHERE s.account_status = 'OPEN' AND s.product_family = 'DEPOSITS'
  AND s.customer_id IN (SELECT customer_id FROM dim_customers WHERE customer_status = 'ACTIVE')
