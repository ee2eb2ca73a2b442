-- needs: account_daily_balances
SELECT t.account_id, t.snapshot_date,
       CAST(t.ledger_balance - p.ledger_balance AS DECIMAL(18,2)) AS ledger_change,
       t.net_transaction_amount,
       CAST(t.ledger_balance - p.ledger_balance - t.net_transaction_amount AS DECIMAL(18,2)) AS difference,
       (t.ledger_balance - p.ledger_balance - t.net_transaction_amount) <> 0 AS is_break
FROM account_daily_balances t
JOIN account_daily_balances p ON p.account_id = t.account_id AND p.snapshot_date = t.snapshot_date - 1
