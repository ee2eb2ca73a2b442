-- needs: clean_customers, clean_accounts, clean_relationships, clean_ledger_transactions, clean_card_transactions, clean_risk_flags, clean_products
SELECT 'core_customers' AS table_name, 'customer_type' AS column_name, customer_type AS bad_value, count(*) AS row_count FROM clean_customers WHERE customer_type NOT IN ('PERSON', 'SOLE_TRADER', 'COMPANY', 'TRUST') GROUP BY 3
UNION ALL SELECT 'core_customers', 'customer_status', customer_status, count(*) FROM clean_customers WHERE customer_status NOT IN ('ACTIVE', 'DORMANT', 'DECEASED', 'OFFBOARDED', 'SUSPENDED') GROUP BY 3
UNION ALL SELECT 'core_accounts', 'account_type', account_type, count(*) FROM clean_accounts WHERE account_type NOT IN ('TRANSACTION', 'SAVINGS', 'TERM_DEPOSIT', 'OFFSET', 'CREDIT_CARD') GROUP BY 3
UNION ALL SELECT 'core_accounts', 'account_status', account_status, count(*) FROM clean_accounts WHERE account_status NOT IN ('OPEN', 'CLOSED', 'FROZEN', 'PENDING_CLOSE', 'CHARGED_OFF') GROUP BY 3
UNION ALL SELECT 'account_relationships', 'relationship_type', relationship_type, count(*) FROM clean_relationships WHERE relationship_type NOT IN ('PRIMARY_OWNER', 'JOINT_OWNER', 'SIGNATORY', 'TRUSTEE', 'GUARANTOR') GROUP BY 3
UNION ALL SELECT 'core_transactions', 'transaction_type', transaction_type, count(*) FROM clean_ledger_transactions WHERE transaction_type NOT IN ('DEP', 'WDR', 'FEE', 'INT_CR', 'INT_DR', 'BPAY', 'OSKO_IN', 'OSKO_OUT', 'REV') GROUP BY 3
UNION ALL SELECT 'core_transactions', 'transaction_status', transaction_status, count(*) FROM clean_ledger_transactions WHERE transaction_status NOT IN ('PENDING', 'POSTED', 'REVERSED', 'FAILED') GROUP BY 3
UNION ALL SELECT 'card_transactions', 'card_transaction_type', card_transaction_type, count(*) FROM clean_card_transactions WHERE card_transaction_type NOT IN ('PURCHASE', 'REFUND', 'CASH_ADVANCE', 'CHARGEBACK') GROUP BY 3
UNION ALL SELECT 'card_transactions', 'card_transaction_status', card_transaction_status, count(*) FROM clean_card_transactions WHERE card_transaction_status NOT IN ('AUTHORIZED', 'CLEARED', 'DECLINED', 'REVERSED') GROUP BY 3
UNION ALL SELECT 'card_transactions', 'fraud_indicator', fraud_indicator, count(*) FROM clean_card_transactions WHERE fraud_indicator NOT IN ('Y', 'N') GROUP BY 3
UNION ALL SELECT 'risk_customer_flags', 'flag_type', flag_type, count(*) FROM clean_risk_flags WHERE flag_type NOT IN ('AML_REVIEW', 'KYC_EXPIRED', 'SANCTIONS_HIT', 'FINANCIAL_HARDSHIP', 'VULNERABLE_CUSTOMER', 'PRIVACY_RESTRICTED') GROUP BY 3
UNION ALL SELECT 'risk_customer_flags', 'flag_status', flag_status, count(*) FROM clean_risk_flags WHERE flag_status NOT IN ('ACTIVE', 'CLEARED', 'FALSE_POSITIVE', 'EXPIRED') GROUP BY 3
UNION ALL SELECT 'product_reference', 'product_family', product_family, count(*) FROM clean_products WHERE product_family NOT IN ('DEPOSITS', 'CARDS', 'MORTGAGES', 'PERSONAL_LENDING') GROUP BY 3
