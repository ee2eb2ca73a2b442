-- needs: fact_transactions, dim_accounts
SELECT state_code, CAST(rank AS INTEGER) AS rank, merchant_name_clean, spend, txn_count FROM (
  SELECT d.state_code, f.merchant_name_clean, CAST(sum(-f.signed_amount) AS DECIMAL(18,2)) AS spend, count(*) AS txn_count,
         row_number() OVER (PARTITION BY d.state_code ORDER BY sum(-f.signed_amount) DESC, f.merchant_name_clean COLLATE "binary" ASC) AS rank
  FROM fact_transactions f JOIN dim_accounts d ON d.account_id = f.account_id
  WHERE f.source_system = 'CARD_PROCESSOR' AND f.transaction_status = 'POSTED' AND f.transaction_category = 'CARD_PURCHASE'
    AND f.currency_code = 'AUD' AND f.merchant_name_clean IS NOT NULL AND d.state_code IS NOT NULL
  GROUP BY d.state_code, f.merchant_name_clean
) WHERE rank <= 10
