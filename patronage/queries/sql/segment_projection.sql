WITH RECURSIVE known AS (
    SELECT DISTINCT segment FROM score_codes
), rates AS (
    SELECT
        known.segment AS origin,
        coalesce(moves.segment, known.segment) AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY known.segment) AS rate
    FROM known
    LEFT JOIN monthly_moves moves ON moves.from_segment = known.segment
    GROUP BY known.segment, moves.segment
), projected(months_ahead, segment, expected_people) AS (
    SELECT 0, known.segment, count(as_of_date)::DOUBLE
    FROM known
    LEFT JOIN monthly_moves moves
        ON moves.segment = known.segment
        AND as_of_date = (SELECT max(as_of_date) FROM monthly_moves)
    GROUP BY known.segment
    UNION ALL
    SELECT
        months_ahead + 1, known.segment,
        sum(if(target = known.segment, expected_people * rate, 0))
    FROM known, projected
    JOIN rates ON origin = projected.segment
    WHERE months_ahead < 12
    GROUP BY months_ahead, known.segment
)
SELECT * FROM projected
