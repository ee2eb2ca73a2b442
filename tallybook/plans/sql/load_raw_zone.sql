SELECT 'account_relationships' AS table_name, count(*) AS row_count FROM account_relationships
UNION ALL SELECT 'branch_reference', count(*) FROM branch_reference
UNION ALL SELECT 'card_transactions', count(*) FROM card_transactions
UNION ALL SELECT 'core_accounts', count(*) FROM core_accounts
UNION ALL SELECT 'core_customers', count(*) FROM core_customers
UNION ALL SELECT 'core_transactions', count(*) FROM core_transactions
UNION ALL SELECT 'daily_account_balances', count(*) FROM daily_account_balances
UNION ALL SELECT 'product_reference', count(*) FROM product_reference
UNION ALL SELECT 'risk_customer_flags', count(*) FROM risk_customer_flags
