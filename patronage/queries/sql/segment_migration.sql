SELECT
    as_of_date, from_segment, segment AS to_segment,
    count(*) AS people,
    count(*) / sum(count(*)) OVER (PARTITION BY as_of_date, from_segment) AS share
FROM monthly_moves
WHERE as_of_date > (SELECT last_day(min(order_date)) FROM fact)
GROUP BY as_of_date, from_segment, segment
