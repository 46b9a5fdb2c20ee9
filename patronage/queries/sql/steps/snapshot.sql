SELECT max(order_purchase_timestamp) + INTERVAL 24 HOURS AS snapshot_time FROM fact
