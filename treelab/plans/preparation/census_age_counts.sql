-- uses: cleaned_records
SELECT age, count(*) AS n_records FROM cleaned_records WHERE origin = 'train' GROUP BY age
