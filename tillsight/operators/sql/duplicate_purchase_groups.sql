-- Purchase rows that occur two or more times, with their number of copies.
SELECT customer_id, transaction_date, amount, category, ingested_at, count(*) AS copies
FROM purchases GROUP BY ALL HAVING count(*) >= 2
