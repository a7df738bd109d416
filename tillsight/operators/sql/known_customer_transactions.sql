-- Purchase rows whose customer id is in the customer table, repeats kept.
SELECT * FROM purchases WHERE customer_id IN (SELECT customer_id FROM customers)
