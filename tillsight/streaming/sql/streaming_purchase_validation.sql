-- Every occurrence of a valid purchase row: known customer, a date and a real amount.
SELECT * FROM purchases
WHERE customer_id IN (SELECT customer_id FROM customers)
  AND transaction_date IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
