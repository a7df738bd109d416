-- Purchase rows with a non-null customer id missing from the customer table.
SELECT * FROM purchases
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
