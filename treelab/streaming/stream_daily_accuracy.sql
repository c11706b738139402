-- uses: log_entries
SELECT model_name, scored_at::DATE AS scored_on, count(*) AS n_entries, count(*) FILTER (is_judged) AS n_judged,
       count(*) FILTER (indexed_label = prediction) AS n_correct, n_correct / nullif(n_judged, 0) AS accuracy,
       avg(score1) AS mean_score1
FROM log_entries
GROUP BY model_name, scored_on
