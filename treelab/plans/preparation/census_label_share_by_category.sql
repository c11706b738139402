-- uses: cleaned_records
WITH counts AS (
    SELECT field_name, category, label, count(*) AS n_records
    FROM parsed_values JOIN cleaned_records USING (origin, record_id)
    WHERE origin = 'train' AND label IS NOT NULL AND NOT is_numeric AND field_name != 'label'
    GROUP BY ALL
)
SELECT *, n_records / sum(n_records) OVER (PARTITION BY field_name, category) AS label_share,
       label_share * sum(n_records) OVER (PARTITION BY field_name)
           / sum(n_records) OVER (PARTITION BY field_name, label) AS lift
FROM counts
