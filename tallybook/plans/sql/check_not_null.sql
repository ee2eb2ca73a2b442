-- needs: clean_customers, clean_accounts, clean_relationships, clean_ledger_transactions, clean_card_transactions, clean_balances, clean_risk_flags, clean_branches, clean_products
SELECT 'core_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM clean_customers
UNION ALL SELECT 'core_customers', 'customer_status', count(*) FILTER (WHERE customer_status IS NULL) FROM clean_customers
UNION ALL SELECT 'core_accounts', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM clean_accounts
UNION ALL SELECT 'core_accounts', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM clean_accounts
UNION ALL SELECT 'core_accounts', 'account_status', count(*) FILTER (WHERE account_status IS NULL) FROM clean_accounts
UNION ALL SELECT 'account_relationships', 'relationship_id', count(*) FILTER (WHERE relationship_id IS NULL) FROM clean_relationships
UNION ALL SELECT 'account_relationships', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM clean_relationships
UNION ALL SELECT 'account_relationships', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM clean_relationships
UNION ALL SELECT 'core_transactions', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM clean_ledger_transactions
UNION ALL SELECT 'core_transactions', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM clean_ledger_transactions
UNION ALL SELECT 'core_transactions', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM clean_ledger_transactions
UNION ALL SELECT 'card_transactions', 'card_transaction_id', count(*) FILTER (WHERE card_transaction_id IS NULL) FROM clean_card_transactions
UNION ALL SELECT 'card_transactions', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM clean_card_transactions
UNION ALL SELECT 'daily_account_balances', 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM clean_balances
UNION ALL SELECT 'daily_account_balances', 'balance_date', count(*) FILTER (WHERE balance_date IS NULL) FROM clean_balances
UNION ALL SELECT 'daily_account_balances', 'ledger_balance', count(*) FILTER (WHERE ledger_balance IS NULL) FROM clean_balances
UNION ALL SELECT 'daily_account_balances', 'available_balance', count(*) FILTER (WHERE available_balance IS NULL) FROM clean_balances
UNION ALL SELECT 'risk_customer_flags', 'risk_flag_id', count(*) FILTER (WHERE risk_flag_id IS NULL) FROM clean_risk_flags
UNION ALL SELECT 'risk_customer_flags', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM clean_risk_flags
UNION ALL SELECT 'branch_reference', 'branch_id', count(*) FILTER (WHERE branch_id IS NULL) FROM clean_branches
UNION ALL SELECT 'product_reference', 'product_code', count(*) FILTER (WHERE product_code IS NULL) FROM clean_products
