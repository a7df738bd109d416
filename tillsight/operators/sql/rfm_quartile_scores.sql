-- Quartile R/F/M scores over the RFM metrics.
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
edges AS (
    SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) AS r,
           quantile_cont(frequency, [0.25, 0.5, 0.75]) AS f,
           quantile_cont(monetary_avg, [0.25, 0.5, 0.75]) AS m
    FROM rfm
),
scores AS (
    SELECT rfm.*,
           (5 - (1 + (recency > r[1])::INT + (recency > r[2])::INT + (recency > r[3])::INT))::INTEGER AS R_score,
           (1 + (frequency > f[1])::INT + (frequency > f[2])::INT + (frequency > f[3])::INT)::INTEGER AS F_score,
           (1 + (monetary_avg > m[1])::INT + (monetary_avg > m[2])::INT + (monetary_avg > m[3])::INT)::INTEGER AS M_score
    FROM rfm, edges
),
scored AS (
    SELECT *, R_score::VARCHAR || F_score::VARCHAR || M_score::VARCHAR AS RFM_Score FROM scores
)
SELECT * FROM scored
