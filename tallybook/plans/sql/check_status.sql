-- needs: fact_transactions
SELECT transaction_id, transaction_status, is_pending FROM fact_transactions WHERE transaction_status <> 'POSTED' AND NOT is_pending
