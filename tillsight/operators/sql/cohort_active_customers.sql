-- Distinct active customers per cohort and purchase month.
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
),
active AS (
    SELECT cohort, purchase_month,
           ((year(purchase_month) - year(cohort)) * 12 + month(purchase_month) - month(cohort))::INTEGER AS period_number,
           count(DISTINCT customer_id) AS customers
    FROM dated GROUP BY cohort, purchase_month
)
SELECT * FROM active
