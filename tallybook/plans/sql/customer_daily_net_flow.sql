-- needs: fact_transactions
SELECT customer_id, posted_date, currency_code, count(*) AS transaction_count,
       CAST(coalesce(sum(signed_amount) FILTER (WHERE signed_amount > 0), 0) AS DECIMAL(18,2)) AS inflow,
       CAST(coalesce(sum(signed_amount) FILTER (WHERE signed_amount < 0), 0) AS DECIMAL(18,2)) AS outflow,
       CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(18,2)) AS net
FROM fact_transactions WHERE transaction_status = 'POSTED' AND NOT is_pending GROUP BY ALL
