-- Recorded first purchase against the earliest observed clean purchase.
WITH clean AS (
    SELECT DISTINCT customer_id, transaction_date,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
           category, ingested_at
    FROM purchases
    WHERE customer_id IN (SELECT customer_id FROM customers)
),
rec AS (SELECT customer_id, min(first_purchase) AS recorded FROM customers GROUP BY customer_id),
obs AS (SELECT customer_id, min(transaction_date) AS observed FROM clean GROUP BY customer_id)
SELECT r.customer_id, r.recorded, o.observed,
       CASE WHEN o.observed IS NULL THEN 'no_purchase'
            WHEN o.observed < r.recorded THEN 'before_record'
            WHEN o.observed > r.recorded THEN 'after_record'
            ELSE 'match' END AS status
FROM rec r LEFT JOIN obs o USING (customer_id)
