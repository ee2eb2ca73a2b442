-- needs: clean_customers, clean_accounts, clean_relationships, clean_ledger_transactions, clean_card_transactions, clean_balances, clean_risk_flags
SELECT 'core_accounts' AS child_table, 'customer_id' AS child_column, customer_id AS missing_key, count(*) AS orphan_rows FROM clean_accounts WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'account_relationships', 'account_id', account_id, count(*) FROM clean_relationships WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM clean_accounts WHERE account_id IS NOT NULL) GROUP BY account_id
UNION ALL SELECT 'account_relationships', 'customer_id', customer_id, count(*) FROM clean_relationships WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'core_transactions', 'account_id', account_id, count(*) FROM clean_ledger_transactions WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM clean_accounts WHERE account_id IS NOT NULL) GROUP BY account_id
UNION ALL SELECT 'card_transactions', 'account_id', account_id, count(*) FROM clean_card_transactions WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM clean_accounts WHERE account_id IS NOT NULL) GROUP BY account_id
UNION ALL SELECT 'daily_account_balances', 'account_id', account_id, count(*) FROM clean_balances WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM clean_accounts WHERE account_id IS NOT NULL) GROUP BY account_id
UNION ALL SELECT 'risk_customer_flags', 'customer_id', customer_id, count(*) FROM clean_risk_flags WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
