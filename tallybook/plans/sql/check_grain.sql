-- needs: clean_balances
SELECT account_id, balance_date, count(*) AS row_count, count(DISTINCT snapshot_created_at_utc) AS distinct_snapshots
FROM clean_balances GROUP BY account_id, balance_date HAVING count(*) > 1
