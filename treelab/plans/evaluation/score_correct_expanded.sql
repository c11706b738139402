-- uses: log_entries
SELECT model_name, record_id, prediction, raw_prediction[1] AS raw_prediction0,
       raw_prediction[2] AS raw_prediction1, probability[1] AS score0, probability[2] AS score1
FROM log_entries
WHERE indexed_label = prediction
