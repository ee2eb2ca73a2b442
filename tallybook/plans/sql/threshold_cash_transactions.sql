-- needs: ledger_normalized
SELECT transaction_id, account_id, posted_date, source_transaction_type, signed_amount
FROM ledger_normalized
WHERE source_transaction_type IN ('DEP', 'WDR') AND transaction_status = 'POSTED' AND currency_code = 'AUD'
  AND abs(signed_amount) >= 10000.00
