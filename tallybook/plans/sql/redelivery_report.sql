SELECT 'core_transactions' AS table_name, (SELECT count(*) FROM core_transactions) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM core_transactions)) AS distinct_rows,
       (SELECT count(*) FROM core_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM core_transactions)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT DISTINCT transaction_id FROM core_transactions)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT transaction_id FROM (SELECT DISTINCT * FROM core_transactions) GROUP BY transaction_id HAVING count(*) >= 2)) AS restated_keys
UNION ALL
SELECT 'card_transactions', (SELECT count(*) FROM card_transactions),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions)),
       (SELECT count(*) FROM card_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions)),
       (SELECT count(*) FROM (SELECT DISTINCT card_transaction_id FROM card_transactions)),
       (SELECT count(*) FROM (SELECT card_transaction_id FROM (SELECT DISTINCT * FROM card_transactions) GROUP BY card_transaction_id HAVING count(*) >= 2))
UNION ALL
SELECT 'daily_account_balances', (SELECT count(*) FROM daily_account_balances),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_account_balances)),
       (SELECT count(*) FROM daily_account_balances) - (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_account_balances)),
       (SELECT count(*) FROM (SELECT DISTINCT account_id, balance_date FROM daily_account_balances)),
       (SELECT count(*) FROM (SELECT account_id, balance_date FROM (SELECT DISTINCT * FROM daily_account_balances) GROUP BY account_id, balance_date HAVING count(*) >= 2))
UNION ALL
SELECT 'risk_customer_flags', (SELECT count(*) FROM risk_customer_flags),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM risk_customer_flags)),
       (SELECT count(*) FROM risk_customer_flags) - (SELECT count(*) FROM (SELECT DISTINCT * FROM risk_customer_flags)),
       (SELECT count(*) FROM (SELECT DISTINCT risk_flag_id FROM risk_customer_flags)),
       (SELECT count(*) FROM (SELECT risk_flag_id FROM (SELECT DISTINCT * FROM risk_customer_flags) GROUP BY risk_flag_id HAVING count(*) >= 2))
