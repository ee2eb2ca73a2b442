-- needs: fact_transactions
SELECT * FROM fact_transactions
