-- Purchases and exact revenue per month and stored category, plus month totals.
WITH clean AS (
    SELECT DISTINCT customer_id, transaction_date,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
           category, ingested_at
    FROM purchases
    WHERE customer_id IN (SELECT customer_id FROM customers)
)
SELECT date_trunc('month', transaction_date)::DATE AS month,
       CASE WHEN grouping(category) = 1 THEN 'all' ELSE 'category' END AS category_level,
       category, count(*) AS purchases,
       coalesce(sum(round(amount * 100)::HUGEINT), 0)::DOUBLE / 100 AS revenue
FROM clean WHERE transaction_date IS NOT NULL
GROUP BY GROUPING SETS ((date_trunc('month', transaction_date)::DATE, category),
                        (date_trunc('month', transaction_date)::DATE))
