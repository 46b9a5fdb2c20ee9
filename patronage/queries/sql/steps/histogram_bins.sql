-- Values are binned in whole hundredths.
WITH long AS (
    SELECT
        filter_id,
        unnest(['recency', 'frequency', 'monetary']) AS metric,
        (unnest([recency, frequency, monetary]) * 100)::HUGEINT AS x
    FROM sliced_people
), ranged AS (
    SELECT *, min(x) OVER chart AS low, max(x) OVER chart - min(x) OVER chart AS span
    FROM long WHERE x IS NOT NULL
    WINDOW chart AS (PARTITION BY filter_id, metric)
)
SELECT
    filter_id, metric, low, span,
    if(span = 0, 0, least(29, (x - low) * 30 // span))::INTEGER AS bin,
    count(*) AS people
FROM ranged
GROUP BY ALL
