-- Share of each first-purchase cohort that has two or more dated clean purchases.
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
per AS (SELECT customer_id, min(cohort) AS cohort, count(*) AS n FROM dated GROUP BY customer_id)
SELECT cohort, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS repeat_rate
FROM per GROUP BY cohort
