-- uses: paired_predictions
SELECT scored_at::DATE AS scored_on, s AS surrogate_prediction, f AS forest_prediction, count(*) AS n_records
FROM paired_predictions
GROUP BY ALL
