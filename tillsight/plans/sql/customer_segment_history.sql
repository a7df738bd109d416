-- Runs of month starts at which a customer has the same segment, with quartile edges recomputed per month.
WITH clean AS (
    SELECT DISTINCT customer_id, transaction_date,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
           category, ingested_at
    FROM purchases
    WHERE customer_id IN (SELECT customer_id FROM customers)
),
bounds AS (
    SELECT date_trunc('month', min(transaction_date))::DATE AS lo, date_trunc('month', max(transaction_date))::DATE AS hi
    FROM clean
),
months AS (
    SELECT unnest(generate_series(lo + INTERVAL 1 MONTH, hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS month FROM bounds
),
rfm AS (
    SELECT m.month, c.customer_id,
           floor((epoch_us(m.month::TIMESTAMP) - epoch_us(max(c.transaction_date))) / 86400000000.0)::BIGINT AS recency,
           count(*) AS frequency,
           CASE WHEN count(c.amount) > 0 THEN coalesce(sum(round(c.amount * 100)::HUGEINT), 0)::DOUBLE / (count(c.amount) * 100)::DOUBLE END AS monetary_avg
    FROM months m JOIN clean c ON c.transaction_date < m.month::TIMESTAMP
    GROUP BY m.month, c.customer_id
),
edges AS (
    SELECT month, quantile_cont(recency, [0.25, 0.5, 0.75]) AS r, quantile_cont(frequency, [0.25, 0.5, 0.75]) AS f,
           quantile_cont(monetary_avg, [0.25, 0.5, 0.75]) AS m
    FROM rfm GROUP BY month
),
scores AS (
    SELECT rfm.month, customer_id,
           5 - (1 + (recency > r[1])::INT + (recency > r[2])::INT + (recency > r[3])::INT) AS R_score,
           1 + (frequency > f[1])::INT + (frequency > f[2])::INT + (frequency > f[3])::INT AS F_score,
           1 + (monetary_avg > m[1])::INT + (monetary_avg > m[2])::INT + (monetary_avg > m[3])::INT AS M_score
    FROM rfm JOIN edges USING (month)
),
segments AS (
    SELECT month, customer_id,
           CASE WHEN R_score::VARCHAR || F_score::VARCHAR || M_score::VARCHAR IN ('444', '434', '443', '433') THEN 'Best Customers'
                WHEN R_score = 4 THEN 'Recent Customers' WHEN F_score = 4 THEN 'Loyal Customers'
                WHEN M_score = 4 THEN 'Big Spenders' WHEN R_score = 1 THEN 'Lost Customers'
                ELSE 'Average Customers' END AS segment
    FROM scores
),
runs AS (
    -- Within a run, the months counted over all segments and over this one grow alike.
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY month)
              - row_number() OVER (PARTITION BY customer_id, segment ORDER BY month) AS run
    FROM segments
),
periods AS (SELECT customer_id, segment, min(month) AS valid_from FROM runs GROUP BY customer_id, segment, run)
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       segment AS Customer_Segment
FROM periods
