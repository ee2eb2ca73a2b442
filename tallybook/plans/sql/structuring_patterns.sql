-- needs: ledger_normalized
SELECT e.account_id, e.window_end, count(*) AS deposit_count, CAST(sum(q.signed_amount) AS DECIMAL(18,2)) AS deposit_total
FROM (SELECT DISTINCT account_id, posted_date AS window_end FROM ledger_normalized
      WHERE source_transaction_type = 'DEP' AND transaction_status = 'POSTED' AND currency_code = 'AUD'
        AND signed_amount >= 9000.00 AND signed_amount < 10000.00) e
JOIN (SELECT account_id, posted_date, signed_amount FROM ledger_normalized
      WHERE source_transaction_type = 'DEP' AND transaction_status = 'POSTED' AND currency_code = 'AUD'
        AND signed_amount >= 9000.00 AND signed_amount < 10000.00) q
  ON q.account_id = e.account_id AND q.posted_date BETWEEN e.window_end - 6 AND e.window_end
GROUP BY e.account_id, e.window_end
HAVING count(*) >= 3
