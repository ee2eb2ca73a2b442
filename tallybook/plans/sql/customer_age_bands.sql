-- needs: dim_customers
SELECT customer_type, age_band, customer_status, count(*) AS customer_count,
       count(*) FILTER (WHERE has_active_risk_flag) AS flagged_count
FROM dim_customers GROUP BY ALL
