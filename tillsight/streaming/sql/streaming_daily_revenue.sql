-- Daily purchases, distinct buyers and exact revenue by purchase day, exact repeats counted once.
WITH d AS (SELECT DISTINCT * FROM purchases WHERE transaction_date IS NOT NULL)
SELECT transaction_date::DATE AS day, count(*) AS purchases, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(CASE WHEN NOT isnan(amount) THEN round(amount * 100)::HUGEINT END), 0)::DOUBLE / 100 AS revenue
FROM d GROUP BY 1
