-- needs: clean_ledger_transactions, clean_card_transactions
SELECT table_name, record_status, lag_days, count(*) AS row_count FROM (
  SELECT 'core_transactions' AS table_name, transaction_status AS record_status,
         CAST(floor(date_diff('microsecond', posted_at_utc, ingested_at_utc) / 86400000000.0) AS BIGINT) AS lag_days
  FROM clean_ledger_transactions
  UNION ALL
  SELECT 'card_transactions', card_transaction_status,
         CAST(floor(date_diff('microsecond', coalesce(cleared_at_utc, authorization_at_utc), ingested_at_utc) / 86400000000.0) AS BIGINT)
  FROM clean_card_transactions
) GROUP BY ALL
