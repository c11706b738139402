-- uses: cleaned_records
SELECT * EXCLUDE (origin) FROM cleaned_records WHERE origin = 'test' AND age = 25
