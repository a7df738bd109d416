-- Per arrival date: rows, rows more than 24 hours late, and the worst delay in whole days.
WITH d AS (
    SELECT ingested_at::DATE AS ingest_date,
           transaction_date IS NOT NULL AND epoch_us(ingested_at) - epoch_us(transaction_date) > 86400000000 AS late,
           floor((epoch_us(ingested_at) - epoch_us(transaction_date)) / 86400000000.0)::BIGINT AS delay
    FROM purchases
)
SELECT ingest_date, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       max(delay) FILTER (WHERE late) AS max_delay_days
FROM d GROUP BY ingest_date
