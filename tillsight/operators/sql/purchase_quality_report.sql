-- One row of data-quality counts over the landing purchases.
WITH ids AS (SELECT DISTINCT customer_id FROM customers)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE p.customer_id IS NULL) AS null_customer_id,
       count(*) FILTER (WHERE p.customer_id IS NOT NULL AND p.customer_id NOT IN (SELECT customer_id FROM ids)) AS orphan_rows,
       count(*) FILTER (WHERE transaction_date IS NULL) AS null_transaction_date,
       count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS null_amount,
       count(*) FILTER (WHERE amount = 0) AS zero_amount,
       count(*) FILTER (WHERE amount < 0) AS negative_amount,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS repeated_rows,
       count(*) FILTER (WHERE transaction_date IS NOT NULL
                        AND epoch_us(ingested_at) - epoch_us(transaction_date) > 86400000000) AS late_rows
FROM purchases p
