-- needs: params, current_cards
SELECT card_transaction_id, account_id, authorization_amount, authorization_currency_code,
       CAST(floor(date_diff('microsecond', authorization_at_utc, (SELECT now_utc FROM params)) / 3600000000.0) AS BIGINT) AS hours_outstanding
FROM current_cards
WHERE card_transaction_status = 'AUTHORIZED' AND cleared_at_utc IS NULL
  AND authorization_at_utc < (SELECT now_utc FROM params) - INTERVAL 5 DAY
