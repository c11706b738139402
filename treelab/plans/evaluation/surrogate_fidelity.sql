-- uses: paired_predictions
SELECT count(*) AS n_rows, count(f) AS n_paired, avg(f) AS mean_forest,
       sum(pow(s - f, 2)) AS sse, sum(pow(s - mean, 2)) AS sst, 1 - sse / nullif(sst, 0) AS fidelity,
       1 - sse / nullif(sum(pow(f - mean, 2)), 0) AS r_squared
FROM (SELECT *, avg(f) OVER () AS mean FROM paired_predictions)
