-- needs: current_flags
SELECT a.customer_id, a.flag_type, a.risk_flag_id AS risk_flag_id_1, b.risk_flag_id AS risk_flag_id_2,
       greatest(a.flag_start_date, b.flag_start_date) AS overlap_start,
       CASE WHEN a.flag_end_date IS NULL THEN b.flag_end_date WHEN b.flag_end_date IS NULL THEN a.flag_end_date
            ELSE least(a.flag_end_date, b.flag_end_date) END AS overlap_end
FROM current_flags a JOIN current_flags b
  ON a.customer_id = b.customer_id AND a.flag_type = b.flag_type AND a.risk_flag_id < b.risk_flag_id
WHERE a.flag_status = 'ACTIVE' AND b.flag_status = 'ACTIVE'
  AND greatest(a.flag_start_date, b.flag_start_date) <= coalesce(least(coalesce(a.flag_end_date, DATE '9999-12-31'), coalesce(b.flag_end_date, DATE '9999-12-31')), DATE '9999-12-31')
