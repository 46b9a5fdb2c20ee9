SELECT
    scope::DATE AS as_of_date,
    * EXCLUDE (kind, scope, last_purchase) REPLACE (monetary::DOUBLE AS monetary)
FROM population_scores
WHERE kind = 'month'
