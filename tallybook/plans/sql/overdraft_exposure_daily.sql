-- needs: fact_account_daily_snapshot
SELECT snapshot_date, product_family, currency_code,
       count(*) AS account_count,
       count(*) FILTER (WHERE is_overdrawn) AS overdrawn_count,
       count(*) FILTER (WHERE is_over_limit) AS over_limit_count,
       CAST(coalesce(sum(available_balance) FILTER (WHERE is_overdrawn), 0) AS DECIMAL(18,2)) AS overdrawn_balance,
       CAST(coalesce(sum(overdraft_limit), 0) AS DECIMAL(18,2)) AS limit_total
FROM fact_account_daily_snapshot GROUP BY ALL
