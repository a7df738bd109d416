-- Customer ids with two or more records, their distinct records, and whether they conflict.
WITH d AS (SELECT customer_id, first_purchase, age, gender, income_segment, count(*) AS copies
           FROM customers GROUP BY ALL)
SELECT customer_id, sum(copies)::BIGINT AS records, count(*) AS distinct_records, count(*) > 1 AS conflicting
FROM d GROUP BY customer_id HAVING sum(copies) >= 2
