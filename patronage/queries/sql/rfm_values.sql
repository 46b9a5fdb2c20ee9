SELECT customer_unique_id, recency, frequency, monetary::DOUBLE AS monetary FROM scored
