-- needs: card_normalized
SELECT merchant_country_code, count(*) AS assessed_count, count(*) FILTER (WHERE is_fraud_suspected) AS suspected_count,
       count(*) FILTER (WHERE is_fraud_suspected) / count(*) AS suspected_rate
FROM card_normalized WHERE is_fraud_suspected IS NOT NULL GROUP BY merchant_country_code
