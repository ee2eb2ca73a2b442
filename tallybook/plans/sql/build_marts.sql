-- needs: dim_customers, dim_accounts, fact_transactions, fact_account_daily_snapshot, customer_risk_profile
SELECT 'dim_customers' AS mart_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_accounts', count(*) FROM dim_accounts
UNION ALL SELECT 'fact_transactions', count(*) FROM fact_transactions
UNION ALL SELECT 'fact_account_daily_snapshot', count(*) FROM fact_account_daily_snapshot
UNION ALL SELECT 'customer_risk_profile', count(*) FROM customer_risk_profile
