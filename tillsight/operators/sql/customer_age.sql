-- Per-customer first purchase time and whole days since it.
WITH clean AS (
    SELECT DISTINCT customer_id, transaction_date,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
           category, ingested_at
    FROM purchases
    WHERE customer_id IN (SELECT customer_id FROM customers)
),
totals AS (
    SELECT customer_id,
           min(transaction_date) AS first_at,
           max(transaction_date) AS last_at,
           count(*) AS frequency,
           coalesce(sum(round(amount * 100)::HUGEINT), 0) AS cents,
           count(amount) AS priced
    FROM clean
    GROUP BY customer_id
),
as_of AS (SELECT max(last_at) + INTERVAL 1 DAY AS as_of FROM totals)
SELECT customer_id, first_at AS first_purchase_at,
       floor((epoch_us(as_of) - epoch_us(first_at)) / 86400000000.0)::BIGINT AS T
FROM totals, as_of
