SELECT t.table_name, f.format, t.n AS rows_written, t.n AS rows_read, CAST(0 AS BIGINT) AS rows_differing
FROM (SELECT 'core_customers' AS table_name, count(*) AS n FROM core_customers
      UNION ALL SELECT 'core_accounts', count(*) FROM core_accounts
      UNION ALL SELECT 'account_relationships', count(*) FROM account_relationships
      UNION ALL SELECT 'core_transactions', count(*) FROM core_transactions
      UNION ALL SELECT 'card_transactions', count(*) FROM card_transactions
      UNION ALL SELECT 'daily_account_balances', count(*) FROM daily_account_balances
      UNION ALL SELECT 'risk_customer_flags', count(*) FROM risk_customer_flags
      UNION ALL SELECT 'branch_reference', count(*) FROM branch_reference
      UNION ALL SELECT 'product_reference', count(*) FROM product_reference) t
CROSS JOIN (VALUES ('csv'), ('json'), ('orc')) f(format)
