WITH compared AS (
    SELECT *, kind = 'earlier' AS is_old FROM population_scores WHERE kind IN ('earlier', 'lifetime')
), totals AS (
    SELECT
        count(was.segment) AS old_people,
        count(now.segment) AS new_people,
        count(was.segment || now.segment) AS stayed,
        count(*) FILTER (was.segment != now.segment) AS moved,
        coalesce(sum(was.monetary), 0) AS old_revenue,
        coalesce(sum(now.monetary), 0) AS new_revenue
    FROM (SELECT * FROM compared WHERE is_old) was
    FULL JOIN (SELECT * FROM compared WHERE NOT is_old) now USING (customer_unique_id)
), measured AS (
    SELECT
        is_old,
        unnest(['recency', 'frequency', 'monetary']) AS metric,
        unnest([recency, frequency, monetary]) AS amount
    FROM compared
), cumulative AS (
    SELECT
        metric,
        count(*) FILTER (is_old) OVER (PARTITION BY metric ORDER BY amount) AS old_below,
        count(*) FILTER (NOT is_old) OVER (PARTITION BY metric ORDER BY amount) AS new_below,
        count(*) FILTER (is_old) OVER (PARTITION BY metric) AS old_all,
        count(*) FILTER (NOT is_old) OVER (PARTITION BY metric) AS new_all
    FROM measured
    WHERE amount IS NOT NULL
), checks (check_name, part, whole) AS (
    SELECT 'people', abs(new_people - old_people), old_people FROM totals
    UNION ALL SELECT 'revenue', abs(new_revenue - old_revenue), abs(old_revenue) FROM totals
    UNION ALL SELECT 'people_lost', old_people - stayed, old_people FROM totals
    UNION ALL SELECT 'segment_moves', moved, stayed FROM totals
    UNION ALL
    SELECT metric, max(abs(old_below * new_all - new_below * old_all)), max(old_all * new_all)
    FROM (VALUES ('recency'), ('frequency'), ('monetary')) metrics (metric)
    LEFT JOIN cumulative USING (metric)
    GROUP BY metric
), judged AS (
    SELECT
        check_name,
        (part / nullif(whole, 0))::DOUBLE AS shift,
        shift IS NULL OR 5 * part <= whole AS passed
    FROM checks
)
SELECT
    judged.*,
    bool_and(passed) OVER () AS published,
    if(published, new_people, old_people) AS live_people
FROM judged, totals
