-- needs: clean_ledger_transactions
SELECT transaction_id, ingested_at_utc AS ingested_at, amount FROM clean_ledger_transactions WHERE amount IS NULL OR amount < 0
