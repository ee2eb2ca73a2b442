-- needs: current_cards
SELECT CAST(authorization_at AS DATE) AS auth_date, decline_reason_code, authorization_currency_code,
       count(*) AS declined_count, CAST(sum(authorization_amount) AS DECIMAL(18,2)) AS declined_amount
FROM current_cards WHERE card_transaction_status = 'DECLINED' GROUP BY ALL
