-- needs: fact_account_daily_snapshot, dim_accounts
SELECT s.snapshot_date, d.state_code, d.branch_id, s.currency_code,
       count(*) AS account_count, count(*) FILTER (WHERE s.account_status = 'OPEN') AS open_count,
       CAST(sum(s.ledger_balance) AS DECIMAL(18,2)) AS ledger_balance_total,
       CAST(sum(s.available_balance) AS DECIMAL(18,2)) AS available_balance_total
FROM fact_account_daily_snapshot s JOIN dim_accounts d ON d.account_id = s.account_id
GROUP BY ALL
