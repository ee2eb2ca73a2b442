-- needs: current_ledger
SELECT r.transaction_id AS reversal_id, r.original_transaction_id,
       o.transaction_id IS NOT NULL AS found,
       coalesce(o.transaction_id IS NOT NULL AND r.account_id = o.account_id, false) AS same_account,
       coalesce(o.transaction_id IS NOT NULL AND r.amount = o.amount, false) AS same_amount,
       CAST(r.posted_date - o.posted_date AS INTEGER) AS days_after,
       o.transaction_status AS original_status
FROM current_ledger r LEFT JOIN current_ledger o ON o.transaction_id = r.original_transaction_id
WHERE r.original_transaction_id IS NOT NULL
