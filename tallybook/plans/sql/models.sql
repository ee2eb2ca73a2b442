-- model: params
SELECT max(balance_date) AS as_of,
       CAST(max(balance_date) + 1 AS TIMESTAMP) AS now_utc
FROM daily_account_balances

-- model: clean_customers
SELECT customer_id,
       upper(trim(customer_type)) AS customer_type,
       date_of_birth,
       upper(trim(tax_residency_country)) AS tax_residency_country,
       CASE WHEN residency_status IS NULL OR trim(residency_status) = '' THEN 'UNKNOWN'
            ELSE upper(trim(residency_status)) END AS residency_status,
       upper(trim(customer_status)) AS customer_status,
       privacy_opt_out,
       created_at AS created_at_utc,
       (created_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS customer_created_at,
       updated_at AS updated_at_utc,
       (updated_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS customer_updated_at,
       closed_at AS closed_at_utc,
       (closed_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS customer_closed_at
FROM core_customers

-- model: clean_accounts
SELECT account_id,
       customer_id,
       upper(trim(product_code)) AS product_code,
       upper(trim(account_type)) AS account_type,
       masked_account_number,
       CASE WHEN currency_code IS NULL OR trim(currency_code) = '' THEN 'AUD'
            ELSE upper(trim(currency_code)) END AS currency_code,
       upper(trim(account_status)) AS account_status,
       branch_id,
       opened_at AS opened_at_utc,
       (opened_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS opened_at,
       closed_at AS closed_at_utc,
       (closed_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS closed_at,
       updated_at AS updated_at_utc,
       (updated_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS account_updated_at
FROM core_accounts

-- model: clean_relationships
SELECT relationship_id, account_id, customer_id,
       upper(trim(relationship_type)) AS relationship_type,
       relationship_start_date, relationship_end_date, is_authorized_to_transact,
       updated_at AS updated_at_utc,
       (updated_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS relationship_updated_at
FROM account_relationships

-- model: clean_ledger_transactions
SELECT transaction_id, account_id,
       posted_at AS posted_at_utc,
       (posted_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS posted_at,
       CAST((posted_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS DATE) AS posted_date,
       effective_date,
       upper(trim(transaction_type)) AS transaction_type,
       transaction_description,
       amount,
       upper(trim(currency_code)) AS currency_code,
       upper(trim(debit_credit_indicator)) AS debit_credit_indicator,
       upper(trim(transaction_status)) AS transaction_status,
       reversal_indicator, original_transaction_id,
       ingested_at AS ingested_at_utc,
       (ingested_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS ingested_at
FROM core_transactions

-- model: clean_card_transactions
SELECT card_transaction_id, account_id, card_id_hash,
       authorization_at AS authorization_at_utc,
       (authorization_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS authorization_at,
       cleared_at AS cleared_at_utc,
       (cleared_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS cleared_at,
       upper(trim(card_transaction_type)) AS card_transaction_type,
       regexp_replace(upper(trim(merchant_name)), '\s+', ' ', 'g') AS merchant_name_clean,
       merchant_category_code,
       upper(trim(merchant_country_code)) AS merchant_country_code,
       authorization_amount,
       upper(trim(authorization_currency_code)) AS authorization_currency_code,
       settlement_amount,
       upper(trim(settlement_currency_code)) AS settlement_currency_code,
       upper(trim(card_transaction_status)) AS card_transaction_status,
       upper(trim(fraud_indicator)) AS fraud_indicator,
       decline_reason_code,
       ingested_at AS ingested_at_utc,
       (ingested_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS ingested_at
FROM card_transactions

-- model: clean_balances
SELECT account_id, balance_date, ledger_balance, available_balance, overdraft_limit, arrears_days,
       upper(trim(currency_code)) AS currency_code,
       snapshot_created_at AS snapshot_created_at_utc,
       (snapshot_created_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS snapshot_created_at
FROM daily_account_balances

-- model: clean_risk_flags
SELECT risk_flag_id, customer_id,
       upper(trim(flag_type)) AS flag_type,
       upper(trim(flag_status)) AS flag_status,
       flag_start_date, flag_end_date,
       upper(trim(severity)) AS severity,
       source_case_id,
       updated_at AS updated_at_utc,
       (updated_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS risk_flag_updated_at
FROM risk_customer_flags

-- model: clean_branches
SELECT branch_id, trim(branch_name) AS branch_name, upper(trim(state_code)) AS state_code,
       trim(region_name) AS region_name, is_active,
       updated_at AS updated_at_utc,
       (updated_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS branch_updated_at
FROM branch_reference

-- model: clean_products
SELECT upper(trim(product_code)) AS product_code, trim(product_name) AS product_name,
       upper(trim(product_family)) AS product_family, upper(trim(account_type)) AS account_type,
       is_offset_eligible, is_interest_bearing,
       updated_at AS updated_at_utc,
       (updated_at AT TIME ZONE 'UTC') AT TIME ZONE 'Australia/Sydney' AS product_updated_at
FROM product_reference

-- model: current_ledger needs: clean_ledger_transactions
SELECT * FROM clean_ledger_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at_utc DESC) = 1

-- model: current_cards needs: clean_card_transactions
SELECT * FROM clean_card_transactions
QUALIFY row_number() OVER (PARTITION BY card_transaction_id ORDER BY ingested_at_utc DESC) = 1

-- model: current_balances needs: clean_balances
SELECT * FROM clean_balances
QUALIFY row_number() OVER (PARTITION BY account_id, balance_date ORDER BY snapshot_created_at_utc DESC) = 1

-- model: current_flags needs: clean_risk_flags
SELECT * FROM clean_risk_flags
QUALIFY row_number() OVER (PARTITION BY risk_flag_id ORDER BY updated_at_utc DESC) = 1

-- model: ledger_normalized needs: current_ledger
SELECT 'ACCT-' || coalesce(transaction_id, '') AS transaction_id,
       transaction_id AS source_transaction_id,
       'CORE_BANKING' AS source_system,
       account_id, posted_at, posted_date,
       transaction_type AS source_transaction_type,
       CASE transaction_type
            WHEN 'DEP' THEN 'DEPOSIT' WHEN 'WDR' THEN 'WITHDRAWAL' WHEN 'FEE' THEN 'FEE'
            WHEN 'INT_CR' THEN 'INTEREST_CREDIT' WHEN 'INT_DR' THEN 'INTEREST_DEBIT'
            WHEN 'BPAY' THEN 'BPAY_PAYMENT' WHEN 'OSKO_IN' THEN 'FAST_PAYMENT_IN'
            WHEN 'OSKO_OUT' THEN 'FAST_PAYMENT_OUT' WHEN 'REV' THEN 'REVERSAL'
            ELSE 'UNMAPPED' END AS transaction_category,
       CAST(NULL AS VARCHAR) AS merchant_category_code,
       CAST(NULL AS VARCHAR) AS merchant_name_clean,
       CAST(NULL AS VARCHAR) AS merchant_country_code,
       CAST(CASE
            WHEN transaction_type IN ('DEP', 'INT_CR', 'OSKO_IN') THEN amount
            WHEN transaction_type IN ('WDR', 'FEE', 'INT_DR', 'OSKO_OUT') THEN -amount
            WHEN transaction_type = 'BPAY' AND NOT coalesce(reversal_indicator, false) THEN -amount
            WHEN debit_credit_indicator = 'D' THEN -amount
            ELSE amount END AS DECIMAL(18,2)) AS signed_amount,
       currency_code, transaction_status,
       transaction_status = 'PENDING' AS is_pending,
       CAST(NULL AS BOOLEAN) AS is_fraud_suspected,
       reversal_indicator, original_transaction_id, ingested_at
FROM current_ledger

-- model: transactions_normalized needs: ledger_normalized, card_normalized
SELECT * FROM ledger_normalized
UNION ALL
SELECT * FROM card_normalized

-- model: daily_activity needs: transactions_normalized
SELECT account_id, posted_date,
       count(*) AS transaction_count,
       CAST(sum(signed_amount) AS DECIMAL(18,2)) AS net_transaction_amount
FROM transactions_normalized
WHERE transaction_status = 'POSTED' AND NOT is_pending
GROUP BY account_id, posted_date

-- model: account_parties needs: params, clean_relationships, clean_accounts, clean_customers
SELECT r.relationship_id, r.account_id,
       a.customer_id AS primary_customer_id,
       r.customer_id AS related_customer_id,
       r.relationship_type, r.relationship_start_date, r.relationship_end_date,
       r.is_authorized_to_transact,
       (r.relationship_end_date IS NULL OR r.relationship_end_date >= (SELECT as_of FROM params)) AS is_current_relationship,
       cu.customer_type AS related_customer_type,
       cu.customer_status AS related_customer_status,
       a.account_status, a.product_code, a.account_type,
       r.relationship_updated_at
FROM clean_relationships r
LEFT JOIN clean_accounts a ON a.account_id = r.account_id
LEFT JOIN clean_customers cu ON cu.customer_id = r.customer_id

-- model: current_risk_flags needs: params, current_flags
SELECT customer_id,
       true AS has_active_risk_flag,
       bool_or(flag_type = 'PRIVACY_RESTRICTED') AS privacy_restricted,
       bool_or(flag_type = 'KYC_EXPIRED') AS kyc_expired
FROM current_flags, params
WHERE flag_status = 'ACTIVE'
  AND flag_start_date <= params.as_of
  AND params.as_of <= coalesce(flag_end_date, DATE '9999-12-31')
GROUP BY customer_id

-- model: fact_transactions needs: transactions_normalized, dim_accounts
SELECT t.transaction_id, t.source_transaction_id, t.source_system, t.account_id,
       d.primary_customer_id AS customer_id, d.product_code, d.account_type,
       t.posted_at, t.posted_date, t.transaction_category, t.merchant_category_code,
       t.merchant_name_clean, t.merchant_country_code, t.signed_amount, t.currency_code,
       t.transaction_status, t.is_pending, t.is_fraud_suspected, t.reversal_indicator,
       t.original_transaction_id, t.ingested_at
FROM transactions_normalized t
JOIN dim_accounts d ON d.account_id = t.account_id
WHERE t.transaction_status = 'POSTED' OR t.is_pending

-- model: fact_account_daily_snapshot needs: account_daily_balances, dim_accounts
SELECT b.account_id, d.primary_customer_id AS customer_id, b.snapshot_date,
       b.ledger_balance, b.available_balance, b.overdraft_limit, b.arrears_days, b.currency_code,
       b.transaction_count, b.net_transaction_amount, b.is_overdrawn, b.is_over_limit,
       b.has_transaction_activity, d.account_status, d.account_type, d.product_code, d.product_family,
       b.snapshot_created_at
FROM account_daily_balances b
JOIN dim_accounts d ON d.account_id = b.account_id

