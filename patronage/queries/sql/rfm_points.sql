SELECT filter_id, customer_unique_id, recency, frequency, monetary::DOUBLE AS monetary, segment
FROM sliced_people
