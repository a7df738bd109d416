-- Revenue share of each tenth of customers ranked by spend (descending, then id).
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
as_of AS (SELECT max(last_at) + INTERVAL 1 DAY AS as_of FROM totals),
rfm AS (
    SELECT customer_id,
           floor((epoch_us(as_of) - epoch_us(last_at)) / 86400000000.0)::BIGINT AS recency,
           frequency,
           cents::DOUBLE / 100 AS monetary_sum,
           CASE WHEN priced > 0 THEN cents::DOUBLE / (priced * 100)::DOUBLE END AS monetary_avg,
           floor((epoch_us(as_of) - epoch_us(first_at)) / 86400000000.0)::BIGINT AS T
    FROM totals, as_of
),
ranked AS (
    SELECT monetary_sum::DECIMAL(30, 2) AS rev,
           row_number() OVER (ORDER BY monetary_sum DESC, customer_id) AS rnk,
           count(*) OVER () AS n
    FROM rfm
),
dec AS (
    SELECT ceil(10 * rnk / n)::INTEGER AS decile, count(*) AS customers, sum(rev) AS rev
    FROM ranked GROUP BY 1
)
SELECT decile, customers, rev::DOUBLE AS revenue,
       CASE WHEN sum(rev) OVER () <> 0 THEN rev::DOUBLE / (sum(rev) OVER ())::DOUBLE END AS revenue_share,
       CASE WHEN sum(rev) OVER () <> 0
            THEN (sum(rev) OVER (ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE
                 / (sum(rev) OVER ())::DOUBLE END AS cumulative_share
FROM dec
