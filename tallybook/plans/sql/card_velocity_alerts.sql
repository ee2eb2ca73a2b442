WITH cur AS (
  SELECT * FROM card_transactions
  QUALIFY row_number() OVER (PARTITION BY card_transaction_id ORDER BY ingested_at DESC) = 1
)
SELECT r.card_transaction_id, r.card_id_hash, r.account_id, r.authorization_at, count(*) AS auths_in_window
FROM cur r JOIN cur o ON o.card_id_hash = r.card_id_hash
 AND o.authorization_at BETWEEN r.authorization_at - INTERVAL 60 MINUTE AND r.authorization_at
GROUP BY r.card_transaction_id, r.card_id_hash, r.account_id, r.authorization_at
HAVING count(*) >= 5
