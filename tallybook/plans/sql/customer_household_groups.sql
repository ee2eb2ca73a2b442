-- needs: params, clean_accounts, clean_relationships
SELECT src AS customer_id, min(dst) AS group_id, count(*) AS group_size FROM (
  WITH RECURSIVE links AS (
    SELECT account_id, customer_id FROM clean_accounts WHERE account_id IS NOT NULL AND customer_id IS NOT NULL
    UNION
    SELECT account_id, customer_id FROM clean_relationships
    WHERE account_id IS NOT NULL AND customer_id IS NOT NULL
      AND (relationship_end_date IS NULL OR relationship_end_date >= (SELECT as_of FROM params))
  ), pairs AS (
    SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM links a JOIN links b ON a.account_id = b.account_id
  ), reach(src, dst) AS (
    SELECT src, dst FROM pairs
    UNION
    SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src
  )
  SELECT src, dst FROM reach
) GROUP BY src
