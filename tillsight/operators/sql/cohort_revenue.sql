-- Purchases, buyers and exact revenue per cohort and months since the cohort.
WITH clean AS (
    SELECT DISTINCT customer_id, transaction_date,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
           category, ingested_at
    FROM purchases
    WHERE customer_id IN (SELECT customer_id FROM customers)
),
dated AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS purchase_month,
           date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM clean WHERE transaction_date IS NOT NULL
)
SELECT cohort,
       ((year(purchase_month) - year(cohort)) * 12 + month(purchase_month) - month(cohort))::INTEGER AS period_number,
       count(*) AS purchases, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(round(amount * 100)::HUGEINT), 0)::DOUBLE / 100 AS revenue
FROM dated GROUP BY 1, 2
