-- uses: request_cases as cases, case_scores
-- models: income_tree
SELECT person_id, request_id, requested_at, predicted_label, score1
FROM census_requests JOIN case_scores ON id = request_id
WHERE status = 'scored' AND person_id IS NOT NULL AND requested_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY requested_at DESC, request_id DESC) = 1
