-- Each customer's earliest clean purchase time and earliest arrival.
WITH clean AS (
    SELECT DISTINCT customer_id, transaction_date,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
           category, ingested_at
    FROM purchases
    WHERE customer_id IN (SELECT customer_id FROM customers)
)
SELECT customer_id, min(transaction_date) AS first_purchase_at, min(ingested_at) AS first_seen_at
FROM clean GROUP BY customer_id
