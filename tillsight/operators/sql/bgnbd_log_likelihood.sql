-- Mean BG/NBD log-likelihood of the valid customers at each stored fit.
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
inputs AS (
    SELECT customer_id, frequency - 1 AS x, T - recency AS tx, T, frequency AS n, monetary_avg AS m,
           coalesce(frequency - 1 >= 0 AND T - recency >= 0 AND T - recency <= T
                    AND (frequency - 1 <> 0 OR T - recency = 0), false) AS bgnbd_ok,
           coalesce(frequency > 0 AND monetary_avg > 0, false) AS gamma_gamma_ok
    FROM rfm
),
ll AS (
    SELECT fit_id,
           lgamma(r + x) - lgamma(r) + r * ln(alpha) + lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
           + CASE WHEN x > 0 THEN greatest(l1, l2) + ln(1 + exp(-abs(l1 - l2))) ELSE l1 END AS ll
    FROM (
        SELECT i.*, f.*,
               -(r + x) * ln(alpha + T) AS l1,
               ln(a) - ln(b + x - 1) - (r + x) * ln(alpha + tx) AS l2
        FROM inputs i, model_fits f WHERE i.bgnbd_ok
    )
)
SELECT f.fit_id, count(ll.ll) AS customers, avg(ll.ll) AS mean_loglik
FROM model_fits f LEFT JOIN ll USING (fit_id) GROUP BY f.fit_id
