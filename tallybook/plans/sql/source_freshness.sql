-- needs: params
SELECT table_name, max_loaded_at,
       CAST(CAST(trunc(date_diff('microsecond', max_loaded_at, (SELECT now_utc FROM params)) / 1000000) AS BIGINT) AS BIGINT) AS age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN CAST(trunc(date_diff('microsecond', max_loaded_at, (SELECT now_utc FROM params)) / 1000000) AS BIGINT) > error_s THEN 'error'
            WHEN CAST(trunc(date_diff('microsecond', max_loaded_at, (SELECT now_utc FROM params)) / 1000000) AS BIGINT) > warn_s THEN 'warn'
            ELSE 'pass' END AS status
FROM (
  SELECT 'core_customers' AS table_name, (SELECT max(updated_at) FROM core_customers) AS max_loaded_at, 108000 AS warn_s, 172800 AS error_s
  UNION ALL SELECT 'core_accounts', (SELECT max(updated_at) FROM core_accounts), 108000, 172800
  UNION ALL SELECT 'account_relationships', (SELECT max(updated_at) FROM account_relationships), 108000, 172800
  UNION ALL SELECT 'core_transactions', (SELECT max(ingested_at) FROM core_transactions), 108000, 172800
  UNION ALL SELECT 'card_transactions', (SELECT max(ingested_at) FROM card_transactions), 43200, 86400
  UNION ALL SELECT 'daily_account_balances', (SELECT max(snapshot_created_at) FROM daily_account_balances), 108000, 172800
  UNION ALL SELECT 'risk_customer_flags', (SELECT max(updated_at) FROM risk_customer_flags), 10800, 21600
  UNION ALL SELECT 'branch_reference', (SELECT max(updated_at) FROM branch_reference), 3888000, 5184000
  UNION ALL SELECT 'product_reference', (SELECT max(updated_at) FROM product_reference), 3888000, 5184000
)
