-- needs: params, dim_accounts, transactions_normalized
SELECT account_id, primary_customer_id, product_code, last_activity_date,
       CAST(as_of - last_activity_date AS INTEGER) AS days_since_activity
FROM (
  SELECT d.account_id, d.primary_customer_id, d.product_code, p.as_of,
         (SELECT max(posted_date) FROM transactions_normalized t
           WHERE t.account_id = d.account_id AND t.transaction_status = 'POSTED' AND NOT t.is_pending
             AND t.posted_date <= p.as_of) AS last_activity_date
  FROM dim_accounts d, params p
  WHERE d.account_status = 'OPEN'
)
WHERE last_activity_date IS NULL OR last_activity_date < as_of - 29
