-- uses: cleaned_records
SELECT record_id, label, ((record_id::HUGEINT * 7919 % 100 + 100) % 100)::INT AS bucket,
       CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS side
FROM cleaned_records
WHERE origin = 'train'
