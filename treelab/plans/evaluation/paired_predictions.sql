-- uses: log_entries
-- Each logged prediction of the surrogate beside the forest's for the same record.
SELECT surrogate.scored_at, surrogate.prediction AS s, forest.prediction AS f
FROM log_entries surrogate
LEFT JOIN log_entries forest ON forest.model_name = 'old_forest' AND forest.record_id = surrogate.record_id
WHERE surrogate.model_name = 'old_surrogate' AND surrogate.prediction IS NOT NULL
