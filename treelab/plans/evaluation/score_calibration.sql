-- uses: log_entries
SELECT model_name, CASE WHEN score1 = 1 THEN 9 ELSE floor(score1 * 10)::INT END AS band,
       count(*) AS n_entries, avg(score1) AS mean_score1, avg(indexed_label) AS observed_rate
FROM log_entries
WHERE indexed_label IN (0, 1) AND score1 IS NOT NULL
GROUP BY model_name, band
