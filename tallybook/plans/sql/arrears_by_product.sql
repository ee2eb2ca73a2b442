-- needs: fact_account_daily_snapshot
SELECT snapshot_date, product_code,
       CASE WHEN arrears_days IS NULL THEN 'UNKNOWN' WHEN arrears_days <= 0 THEN 'CURRENT'
            WHEN arrears_days < 30 THEN '1_29' WHEN arrears_days < 60 THEN '30_59'
            WHEN arrears_days < 90 THEN '60_89' ELSE '90_PLUS' END AS arrears_band,
       count(*) AS account_count, CAST(sum(ledger_balance) AS DECIMAL(18,2)) AS ledger_balance_total
FROM fact_account_daily_snapshot GROUP BY ALL
