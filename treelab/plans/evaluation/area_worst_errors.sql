-- uses: log_entries
SELECT model_name, record_id, area_id,
       (row_number() OVER (PARTITION BY model_name, area_id ORDER BY confidence DESC, record_id))::INT AS error_rank,
       indexed_label, prediction, confidence
FROM (SELECT *, probability[prediction + 1] AS confidence FROM log_entries WHERE prediction >= 0)
WHERE indexed_label != prediction AND confidence BETWEEN 0 AND 1
QUALIFY error_rank <= 3
