-- uses: parsed_values
-- One cleaned row per census record or line.
SELECT origin, record_id,
       max(number) FILTER (field_name = 'age') AS age,
       max(category) FILTER (field_name = 'workclass') AS workclass,
       max(number) FILTER (field_name = 'fnlwgt') AS fnlwgt,
       max(category) FILTER (field_name = 'education') AS education,
       max(number) FILTER (field_name = 'education_num') AS education_num,
       max(category) FILTER (field_name = 'marital_status') AS marital_status,
       max(category) FILTER (field_name = 'occupation') AS occupation,
       max(category) FILTER (field_name = 'relationship') AS relationship,
       max(category) FILTER (field_name = 'race') AS race,
       max(category) FILTER (field_name = 'sex') AS sex,
       max(number) FILTER (field_name = 'capital_gain') AS capital_gain,
       max(number) FILTER (field_name = 'capital_loss') AS capital_loss,
       max(number) FILTER (field_name = 'hours_per_week') AS hours_per_week,
       max(category) FILTER (field_name = 'native_country') AS native_country,
       max(category) FILTER (field_name = 'label') AS label
FROM parsed_values
GROUP BY origin, record_id
