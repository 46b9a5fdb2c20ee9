SELECT * EXCLUDE (kind, scope) REPLACE (monetary::DOUBLE AS monetary)
FROM population_scores
WHERE kind = 'lifetime'
