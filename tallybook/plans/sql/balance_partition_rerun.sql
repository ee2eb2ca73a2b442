SELECT * FROM daily_account_balances QUALIFY row_number() OVER (PARTITION BY account_id, balance_date ORDER BY snapshot_created_at DESC) = 1
