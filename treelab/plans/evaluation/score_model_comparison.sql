-- uses: log_entries
WITH judged AS (
    SELECT *, indexed_label = prediction AS is_right FROM log_entries WHERE is_judged
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
       count(*) FILTER (a.prediction = b.prediction) AS n_agree,
       count(*) FILTER (a.is_right AND b.is_right) AS n_both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a,
       count(*) FILTER (b.is_right AND NOT a.is_right) AS n_only_b,
       pow(n_only_a - n_only_b, 2) / nullif(n_only_a + n_only_b, 0) AS mcnemar
FROM judged a JOIN judged b ON a.record_id = b.record_id AND a.model_name < b.model_name
GROUP BY model_a, model_b
