-- uses: request_cases
SELECT field_name, value AS category, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT person_id) AS n_persons, min(received_at) AS first_received_at
FROM request_cases JOIN model_features USING (field_name) JOIN census_requests ON request_id = id
WHERE model_name = 'income_tree' AND (value IS NULL OR len(categories) > 0 AND NOT list_contains(categories, value))
GROUP BY field_name, value
