-- uses: request_cases as cases, case_scores
-- models: income_forest
SELECT DISTINCT request_id, requested_at, status, predicted_label, score1
FROM census_requests JOIN case_scores ON id = request_id
