-- uses: request_cases as cases, case_scores
-- models: income_tree
SELECT id AS request_id, leaf_no, predicted_label, raw_prediction0, raw_prediction1, score0, score1
FROM case_scores
