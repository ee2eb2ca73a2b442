-- needs: dim_accounts, dim_customers
SELECT c.customer_type, a.product_family, a.account_status, count(*) AS account_count, count(DISTINCT a.primary_customer_id) AS customer_count
FROM dim_accounts a LEFT JOIN dim_customers c ON c.customer_id = a.primary_customer_id
GROUP BY ALL
