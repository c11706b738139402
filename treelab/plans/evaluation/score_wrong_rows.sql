-- uses: log_entries
SELECT model_name, record_id,
       CASE WHEN indexed_label >= 0 THEN class_names[indexed_label + 1] END AS label,
       CASE WHEN prediction >= 0 THEN class_names[prediction + 1] END AS predicted_label,
       indexed_label, prediction, workclass, education, marital_status, occupation, race, sex, native_country,
       age, capital_gain, capital_loss, hours_per_week
FROM log_entries LEFT JOIN model_catalog USING (model_name)
WHERE indexed_label != prediction
