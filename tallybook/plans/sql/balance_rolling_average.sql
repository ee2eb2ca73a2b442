-- needs: current_balances
SELECT a.account_id, a.balance_date, count(*) AS rows_in_window, avg(CAST(b.available_balance AS DOUBLE)) AS avg_available_balance
FROM current_balances a
JOIN current_balances b ON b.account_id = a.account_id AND b.balance_date BETWEEN a.balance_date - 6 AND a.balance_date
GROUP BY a.account_id, a.balance_date
