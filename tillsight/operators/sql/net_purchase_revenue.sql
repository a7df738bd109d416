-- Every purchase with the exact sum of its refunds; copies of a receipt count once.
WITH rows AS (
    SELECT receipt_id, any_value(refund_of) AS refund_of, any_value(customer_id) AS customer_id,
           any_value(transaction_date) AS transaction_date,
           any_value(CASE WHEN NOT isnan(amount) THEN round(amount * 100)::HUGEINT END) AS cents
    FROM receipts GROUP BY receipt_id
),
refunds AS (
    SELECT refund_of, count(*) AS refunds, coalesce(sum(cents), 0) AS cents FROM rows WHERE refund_of IS NOT NULL GROUP BY refund_of
)
SELECT p.receipt_id, p.customer_id, p.transaction_date, p.cents::DOUBLE / 100 AS gross,
       coalesce(r.refunds, 0) AS refunds, coalesce(r.cents, 0)::DOUBLE / 100 AS refunded,
       (p.cents + coalesce(r.cents, 0))::DOUBLE / 100 AS net
FROM rows p LEFT JOIN refunds r ON r.refund_of = p.receipt_id
WHERE p.refund_of IS NULL
