-- needs: card_normalized
SELECT account_id, currency_code, count(*) AS pending_count, CAST(sum(signed_amount) AS DECIMAL(18,2)) AS pending_net_amount
FROM card_normalized WHERE is_pending GROUP BY account_id, currency_code
