-- Dated clean purchases with the customer's first-purchase month and their own month.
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
SELECT customer_id, transaction_date, amount, category, ingested_at, cohort, purchase_month FROM dated
