SELECT
    scope AS customer_state,
    * EXCLUDE (kind, scope, last_purchase) REPLACE (monetary::DOUBLE AS monetary)
FROM population_scores
WHERE kind = 'state'
