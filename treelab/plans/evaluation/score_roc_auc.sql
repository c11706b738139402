-- uses: log_entries
-- The area is found here from mean ranks, as in the Mann-Whitney test.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score1)
              + (count(*) OVER (PARTITION BY model_name, score1) - 1) / 2 AS mean_rank
    FROM log_entries
    WHERE indexed_label IN (0, 1) AND score1 IS NOT NULL
)
SELECT model_name, count(*) FILTER (indexed_label = 1) AS n_positive,
       count(*) FILTER (indexed_label = 0) AS n_negative,
       (sum(mean_rank * indexed_label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc,
       avg(pow(score1 - indexed_label, 2)) AS brier
FROM ranked
GROUP BY model_name
