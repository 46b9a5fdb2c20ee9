SELECT * EXCLUDE (total_price, total_freight) FROM published_fact
