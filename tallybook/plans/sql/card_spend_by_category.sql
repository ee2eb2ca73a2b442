-- needs: card_normalized
SELECT strftime(posted_date, '%Y-%m') AS month, merchant_category_code, currency_code,
       count(*) AS txn_count, CAST(sum(-signed_amount) AS DECIMAL(18,2)) AS spend, count(DISTINCT account_id) AS account_count
FROM card_normalized
WHERE transaction_status = 'POSTED' AND transaction_category IN ('CARD_PURCHASE', 'CASH_ADVANCE')
GROUP BY ALL
