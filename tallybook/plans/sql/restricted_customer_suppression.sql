-- needs: dim_customers
SELECT customer_id, customer_type,
       CASE WHEN privacy_restricted THEN NULL ELSE age_band END AS age_band,
       CASE WHEN privacy_restricted THEN NULL ELSE tax_residency_country END AS tax_residency_country,
       CASE WHEN privacy_restricted THEN NULL ELSE residency_status END AS residency_status,
       customer_status, privacy_opt_out, has_active_risk_flag, privacy_restricted, kyc_expired,
       customer_created_at, customer_updated_at, customer_closed_at
FROM dim_customers
