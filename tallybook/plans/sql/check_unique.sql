-- needs: clean_customers, clean_accounts, clean_relationships, clean_ledger_transactions, clean_card_transactions, clean_risk_flags, clean_branches, clean_products
SELECT 'core_customers' AS table_name, 'customer_id' AS column_name, customer_id AS key_value, count(*) AS row_count FROM clean_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'core_accounts', 'account_id', account_id, count(*) FROM clean_accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL SELECT 'account_relationships', 'relationship_id', relationship_id, count(*) FROM clean_relationships WHERE relationship_id IS NOT NULL GROUP BY relationship_id HAVING count(*) > 1
UNION ALL SELECT 'core_transactions', 'transaction_id', transaction_id, count(*) FROM clean_ledger_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL SELECT 'card_transactions', 'card_transaction_id', card_transaction_id, count(*) FROM clean_card_transactions WHERE card_transaction_id IS NOT NULL GROUP BY card_transaction_id HAVING count(*) > 1
UNION ALL SELECT 'risk_customer_flags', 'risk_flag_id', risk_flag_id, count(*) FROM clean_risk_flags WHERE risk_flag_id IS NOT NULL GROUP BY risk_flag_id HAVING count(*) > 1
UNION ALL SELECT 'branch_reference', 'branch_id', branch_id, count(*) FROM clean_branches WHERE branch_id IS NOT NULL GROUP BY branch_id HAVING count(*) > 1
UNION ALL SELECT 'product_reference', 'product_code', product_code, count(*) FROM clean_products WHERE product_code IS NOT NULL GROUP BY product_code HAVING count(*) > 1
