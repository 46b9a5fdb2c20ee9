SELECT * EXCLUDE (kind, scope, last_purchase) FROM population_scores WHERE kind = 'lifetime'
