-- Customers per (segment at 2025-07-01, segment at 2026-01-01), each recomputed from earlier purchases.
WITH clean AS (
    SELECT DISTINCT customer_id, transaction_date,
           CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
           category, ingested_at
    FROM purchases
    WHERE customer_id IN (SELECT customer_id FROM customers)
),
rfm_from AS (
    SELECT customer_id,
           floor((epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(max(transaction_date))) / 86400000000.0)::BIGINT AS recency,
           count(*) AS frequency,
           CASE WHEN count(amount) > 0 THEN coalesce(sum(round(amount * 100)::HUGEINT), 0)::DOUBLE / (count(amount) * 100)::DOUBLE END AS monetary_avg
    FROM clean WHERE transaction_date < TIMESTAMP '2025-07-01 00:00:00' GROUP BY customer_id
),
seg_from AS (
    SELECT customer_id, CASE WHEN RFM_Score IN ('444', '434', '443', '433') THEN 'Best Customers'
                WHEN R_score = 4 THEN 'Recent Customers' WHEN F_score = 4 THEN 'Loyal Customers'
                WHEN M_score = 4 THEN 'Big Spenders' WHEN R_score = 1 THEN 'Lost Customers'
                ELSE 'Average Customers' END AS segment
    FROM (
        SELECT *, R_score::VARCHAR || F_score::VARCHAR || M_score::VARCHAR AS RFM_Score FROM (
            SELECT customer_id,
                   5 - (1 + (recency > e.r[1])::INT + (recency > e.r[2])::INT + (recency > e.r[3])::INT) AS R_score,
                   1 + (frequency > e.f[1])::INT + (frequency > e.f[2])::INT + (frequency > e.f[3])::INT AS F_score,
                   1 + (monetary_avg > e.m[1])::INT + (monetary_avg > e.m[2])::INT + (monetary_avg > e.m[3])::INT AS M_score
            FROM rfm_from, (SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) AS r,
                                 quantile_cont(frequency, [0.25, 0.5, 0.75]) AS f,
                                 quantile_cont(monetary_avg, [0.25, 0.5, 0.75]) AS m FROM rfm_from) e
        )
    )
),
rfm_to AS (
    SELECT customer_id,
           floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(max(transaction_date))) / 86400000000.0)::BIGINT AS recency,
           count(*) AS frequency,
           CASE WHEN count(amount) > 0 THEN coalesce(sum(round(amount * 100)::HUGEINT), 0)::DOUBLE / (count(amount) * 100)::DOUBLE END AS monetary_avg
    FROM clean WHERE transaction_date < TIMESTAMP '2026-01-01 00:00:00' GROUP BY customer_id
),
seg_to AS (
    SELECT customer_id, CASE WHEN RFM_Score IN ('444', '434', '443', '433') THEN 'Best Customers'
                WHEN R_score = 4 THEN 'Recent Customers' WHEN F_score = 4 THEN 'Loyal Customers'
                WHEN M_score = 4 THEN 'Big Spenders' WHEN R_score = 1 THEN 'Lost Customers'
                ELSE 'Average Customers' END AS segment
    FROM (
        SELECT *, R_score::VARCHAR || F_score::VARCHAR || M_score::VARCHAR AS RFM_Score FROM (
            SELECT customer_id,
                   5 - (1 + (recency > e.r[1])::INT + (recency > e.r[2])::INT + (recency > e.r[3])::INT) AS R_score,
                   1 + (frequency > e.f[1])::INT + (frequency > e.f[2])::INT + (frequency > e.f[3])::INT AS F_score,
                   1 + (monetary_avg > e.m[1])::INT + (monetary_avg > e.m[2])::INT + (monetary_avg > e.m[3])::INT AS M_score
            FROM rfm_to, (SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) AS r,
                                 quantile_cont(frequency, [0.25, 0.5, 0.75]) AS f,
                                 quantile_cont(monetary_avg, [0.25, 0.5, 0.75]) AS m FROM rfm_to) e
        )
    )
)
SELECT f.segment AS from_segment, t.segment AS to_segment, count(*) AS customers
FROM seg_to t FULL JOIN seg_from f USING (customer_id)
GROUP BY 1, 2
