SELECT
    metric, people, q[1] / unit AS q25, q[2] / unit AS q50, q[3] / unit AS q75,
    (FROM snapshot) AS snapshot_time
FROM (
    SELECT 'recency', count(recency), quantile_cont(recency, [0.25, 0.5, 0.75]), 1 FROM scored
    UNION ALL
    SELECT 'frequency', count(*), quantile_cont(frequency, [0.25, 0.5, 0.75]), 1 FROM scored
    UNION ALL
    SELECT 'monetary', count(*), quantile_cont((monetary * 100)::BIGINT, [0.25, 0.5, 0.75]), 100
    FROM scored
) AS cuts(metric, people, q, unit)
