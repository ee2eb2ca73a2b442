-- needs: customer_risk_profile
SELECT snapshot_date, count(*) AS customer_count,
       count(*) FILTER (WHERE aml_review_required) AS aml_review_count,
       count(*) FILTER (WHERE kyc_expired) AS kyc_expired_count,
       count(*) FILTER (WHERE sanctions_screening_hit) AS sanctions_hit_count,
       count(*) FILTER (WHERE hardship_active) AS hardship_count,
       count(*) FILTER (WHERE vulnerable_customer) AS vulnerable_count,
       count(*) FILTER (WHERE privacy_restricted) AS privacy_restricted_count,
       count(*) FILTER (WHERE has_any_active_risk_flag) AS any_active_count
FROM customer_risk_profile GROUP BY snapshot_date
