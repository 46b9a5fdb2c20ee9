SELECT
    filter_id, segment, recency, frequency,
    count(*) AS people,
    sum(monetary)::DOUBLE AS total_monetary,
    max(monetary)::DOUBLE AS max_monetary
FROM sliced_people
GROUP BY ALL
