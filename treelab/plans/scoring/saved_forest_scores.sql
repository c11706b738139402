-- uses: record_cases as cases, case_scores, record_labels
-- models: income_forest
SELECT id AS record_id, label, predicted_label, raw_prediction0, raw_prediction1, score0, score1, n_votes1
FROM case_scores JOIN record_labels USING (id)
WHERE status = 'scored'
