-- Every set of fact rows that is scored on its own, named by a kind and a scope.
WITH purchases AS (
    SELECT
        customer_unique_id, order_purchase_timestamp, payment_value,
        ingest_seq, order_date, state_label
    FROM fact
)
SELECT 'lifetime' AS kind, '' AS scope, * FROM purchases
UNION ALL BY NAME
SELECT 'state' AS kind, state_label AS scope, * FROM purchases
UNION ALL BY NAME
SELECT 'year' AS kind, '' AS scope, * FROM purchases
WHERE order_purchase_timestamp >= (FROM snapshot) - INTERVAL 365 DAYS
UNION ALL BY NAME
SELECT 'current' AS kind, '' AS scope, * FROM purchases
WHERE ingest_seq IN (SELECT max(ingest_seq) FROM typed_orders GROUP BY order_id)
UNION ALL BY NAME
SELECT 'month' AS kind, month_end::VARCHAR AS scope, purchases.* FROM purchases
JOIN (SELECT DISTINCT last_day(order_date) AS month_end FROM purchases) ON order_date <= month_end
UNION ALL BY NAME
SELECT 'earlier' AS kind, '' AS scope, * FROM earlier_fact
UNION ALL BY NAME
SELECT 'merged' AS kind, '' AS scope, purchases.* REPLACE (group_id AS customer_unique_id)
FROM purchases
LEFT JOIN linked_people linked ON linked.customer_unique_id = purchases.customer_unique_id
