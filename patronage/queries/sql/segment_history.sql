WITH runs AS (
    SELECT customer_unique_id, segment, min(as_of_date) AS valid_from, count(*) AS snapshots
    FROM (
        SELECT *, count_if(segment <> from_segment)
            OVER (PARTITION BY customer_unique_id ORDER BY as_of_date) AS run
        FROM monthly_moves
    )
    GROUP BY customer_unique_id, segment, run
)
SELECT
    customer_unique_id, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY valid_from) AS valid_to,
    segment, snapshots, valid_to IS NULL AS is_current
FROM runs
