-- Customer ids that no purchase row refers to, with their number of records.
SELECT customer_id, count(*) AS records FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM purchases WHERE customer_id IS NOT NULL)
GROUP BY customer_id
