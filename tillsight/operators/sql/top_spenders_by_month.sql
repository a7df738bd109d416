-- The ten biggest-spending customers of each month (exact spend, ties by id).
WITH clean AS (
    SELECT DISTINCT customer_id, transaction_date,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
           category, ingested_at
    FROM purchases
    WHERE customer_id IN (SELECT customer_id FROM customers)
),
spend AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month, customer_id,
           sum(round(amount * 100)::HUGEINT) AS cents
    FROM clean WHERE transaction_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, rnk::INTEGER AS rank, customer_id, cents::DOUBLE / 100 AS spend FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY cents DESC, customer_id) AS rnk FROM spend
) WHERE rnk <= 10
