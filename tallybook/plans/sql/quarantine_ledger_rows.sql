SELECT transaction_id, ingested_at, reason FROM (
  SELECT t.transaction_id, t.ingested_at,
         CASE WHEN NOT EXISTS (SELECT 1 FROM core_accounts a WHERE a.account_id = t.account_id) THEN 'orphan_account'
              WHEN t.amount IS NULL OR t.amount < 0 THEN 'bad_amount'
              WHEN upper(trim(t.transaction_type)) IS NULL OR upper(trim(t.transaction_type)) NOT IN ('DEP', 'WDR', 'FEE', 'INT_CR', 'INT_DR', 'BPAY', 'OSKO_IN', 'OSKO_OUT', 'REV') THEN 'unknown_type'
              WHEN upper(trim(t.debit_credit_indicator)) IS NULL OR upper(trim(t.debit_credit_indicator)) NOT IN ('D', 'C') THEN 'unknown_direction'
              WHEN upper(trim(t.transaction_status)) IS NULL OR upper(trim(t.transaction_status)) NOT IN ('PENDING', 'POSTED', 'REVERSED', 'FAILED') THEN 'unknown_status'
         END AS reason
  FROM core_transactions t
) WHERE reason IS NOT NULL
