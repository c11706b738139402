-- uses: cleaned_records
SELECT * FROM cleaned_records WHERE origin IN ('train', 'test')
