-- Every raw value of the census records and lines, one per row, with its cleaned text or number.
WITH value_lists AS (
    SELECT 'train' AS origin, record_id, list_value(*COLUMNS('^c[0-9]+$')) AS raw_values FROM census_train
    UNION ALL
    SELECT 'test', record_id, list_value(*COLUMNS('^c[0-9]+$')) FROM census_test
    UNION ALL
    SELECT 'line', line_id, string_split(line_text, ',') FROM census_lines
), layout (field_no, field_name, is_numeric) AS (
    VALUES (0, 'age', true), (1, 'workclass', false), (2, 'fnlwgt', true), (3, 'education', false),
           (4, 'education_num', true), (5, 'marital_status', false), (6, 'occupation', false),
           (7, 'relationship', false), (8, 'race', false), (9, 'sex', false),
           (10, 'capital_gain', true), (11, 'capital_loss', true), (12, 'hours_per_week', true),
           (13, 'native_country', false), (14, 'label', false)
), positioned AS (
    SELECT origin, record_id, unnest(raw_values) AS raw, unnest(range(len(raw_values))) AS field_no
    FROM value_lists
)
SELECT origin, record_id, field_no, field_name, is_numeric, raw,
       CASE WHEN field_name = 'label' THEN nullif(replace(regexp_replace(raw, '^ +', ''), '.', ''), '')
            WHEN NOT is_numeric THEN nullif(regexp_replace(raw, '^ +', ''), '') END AS category,
       CASE WHEN is_numeric
             AND regexp_full_match(raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(raw AS DOUBLE)) THEN try_cast(raw AS DOUBLE) END AS number
FROM positioned JOIN layout USING (field_no)
