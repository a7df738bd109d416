-- Default as-of instant: latest clean purchase time plus 24 hours.
WITH clean AS (
    SELECT DISTINCT customer_id, transaction_date,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
           category, ingested_at
    FROM purchases
    WHERE customer_id IN (SELECT customer_id FROM customers)
)
SELECT max(transaction_date) + INTERVAL 1 DAY AS as_of FROM clean
