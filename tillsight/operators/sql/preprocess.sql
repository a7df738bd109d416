-- Clean purchases ordered by purchase time, null times last.
WITH clean AS (
    SELECT DISTINCT customer_id, transaction_date,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
           category, ingested_at
    FROM purchases
    WHERE customer_id IN (SELECT customer_id FROM customers)
)
SELECT * FROM clean ORDER BY transaction_date ASC NULLS LAST
