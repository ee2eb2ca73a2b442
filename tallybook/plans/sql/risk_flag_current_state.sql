SELECT * FROM risk_customer_flags QUALIFY row_number() OVER (PARTITION BY risk_flag_id ORDER BY updated_at DESC) = 1
