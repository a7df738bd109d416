-- The per-customer summary of all clean purchases that the daily merges must reproduce.
WITH clean AS (
    SELECT DISTINCT customer_id, transaction_date,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
           category, ingested_at
    FROM purchases
    WHERE customer_id IN (SELECT customer_id FROM customers)
)
SELECT customer_id, min(transaction_date) AS first_purchase_at, max(transaction_date) AS last_purchase_at,
       count(*) AS frequency,
       coalesce(sum(round(amount * 100)::HUGEINT), 0)::DOUBLE / 100 AS monetary_sum,
       CASE WHEN count(amount) > 0 THEN coalesce(sum(round(amount * 100)::HUGEINT), 0)::DOUBLE / (count(amount) * 100)::DOUBLE END AS monetary_avg
FROM clean GROUP BY customer_id
