-- uses: log_entries
SELECT model_name, field_name, category, count(*) AS n_entries, avg(score1) AS mean_score1,
       avg((indexed_label != prediction)::INT) FILTER (is_judged) AS error_rate,
       avg((prediction = 1)::INT) FILTER (is_judged AND indexed_label != 1) AS false_positive_rate,
       avg((prediction != 1)::INT) FILTER (is_judged AND indexed_label = 1) AS false_negative_rate
FROM log_entries UNPIVOT INCLUDE NULLS (
    category FOR field_name IN (workclass, education, marital_status, occupation, race, sex, native_country))
GROUP BY model_name, field_name, category
