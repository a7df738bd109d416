-- Per repeat customer: purchases, mean and longest gap between consecutive dated purchases.
WITH clean AS (
    SELECT DISTINCT customer_id, transaction_date,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
           category, ingested_at
    FROM purchases
    WHERE customer_id IN (SELECT customer_id FROM customers)
),
g AS (
    SELECT customer_id, transaction_date,
           epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date)) AS gap
    FROM clean WHERE transaction_date IS NOT NULL
)
SELECT customer_id, count(*) AS purchases,
       (epoch_us(max(transaction_date)) - epoch_us(min(transaction_date)))::DOUBLE / ((count(*) - 1) * 86400000000)::DOUBLE AS mean_gap_days,
       max(gap)::DOUBLE / 86400000000.0 AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
