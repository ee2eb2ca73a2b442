SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY card_transaction_id ORDER BY ingested_at DESC) = 1
