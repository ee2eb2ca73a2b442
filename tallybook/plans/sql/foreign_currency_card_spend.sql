-- needs: current_cards
SELECT merchant_country_code, authorization_currency_code, count(*) AS txn_count,
       CAST(sum(authorization_amount) AS DECIMAL(18,2)) AS authorized_total,
       CAST(coalesce(sum(settlement_amount) FILTER (WHERE settlement_currency_code = 'AUD'), 0) AS DECIMAL(18,2)) AS settled_aud_total
FROM current_cards
WHERE card_transaction_status = 'CLEARED' AND authorization_currency_code <> 'AUD'
GROUP BY ALL
