-- uses: log_entries
SELECT DISTINCT model_name, score1 AS threshold,
       (sum(indexed_label) OVER at_or_above)::BIGINT AS true_positives,
       (sum(1 - indexed_label) OVER at_or_above)::BIGINT AS false_positives,
       true_positives / (true_positives + false_positives) AS precision_rate,
       true_positives / nullif(sum(indexed_label) OVER model, 0) AS recall_rate,
       false_positives / nullif(sum(1 - indexed_label) OVER model, 0) AS false_positive_rate
FROM log_entries
WHERE indexed_label IN (0, 1) AND score1 IS NOT NULL
WINDOW at_or_above AS (PARTITION BY model_name ORDER BY score1 DESC), model AS (PARTITION BY model_name)
