-- needs: card_normalized
SELECT merchant_name_clean,
       count(*) FILTER (WHERE transaction_category = 'CARD_PURCHASE') AS purchase_count,
       count(*) FILTER (WHERE transaction_category = 'CHARGEBACK') AS chargeback_count,
       CASE WHEN count(*) FILTER (WHERE transaction_category = 'CARD_PURCHASE') > 0
            THEN count(*) FILTER (WHERE transaction_category = 'CHARGEBACK') / count(*) FILTER (WHERE transaction_category = 'CARD_PURCHASE') END AS chargeback_ratio
FROM card_normalized
WHERE transaction_status = 'POSTED' AND merchant_name_clean IS NOT NULL AND transaction_category IN ('CARD_PURCHASE', 'CHARGEBACK')
GROUP BY merchant_name_clean
