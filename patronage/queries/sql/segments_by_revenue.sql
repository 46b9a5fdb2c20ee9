SELECT segment, count(*) AS customer_count, sum(monetary)::DOUBLE AS revenue
FROM scored
GROUP BY segment
ORDER BY revenue DESC, segment
