-- R/F/M scores by fixed right-closed break points.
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
scores AS (
    SELECT rfm.*,
           (CASE WHEN recency IS NULL OR recency <= 0 THEN NULL WHEN recency <= 7 THEN 4
                 WHEN recency <= 30 THEN 3 WHEN recency <= 90 THEN 2 ELSE 1 END)::INTEGER AS R_score,
           (CASE WHEN frequency IS NULL OR frequency <= 0 THEN NULL WHEN frequency <= 2 THEN 1
                 WHEN frequency <= 5 THEN 2 WHEN frequency <= 10 THEN 3 ELSE 4 END)::INTEGER AS F_score,
           (CASE WHEN monetary_avg IS NULL OR monetary_avg <= 0 THEN NULL WHEN monetary_avg <= 100 THEN 1
                 WHEN monetary_avg <= 250 THEN 2 WHEN monetary_avg <= 500 THEN 3 ELSE 4 END)::INTEGER AS M_score
    FROM rfm
)
SELECT *, R_score::VARCHAR || F_score::VARCHAR || M_score::VARCHAR AS RFM_Score FROM scores
