-- uses: cleaned_records
SELECT workclass, education, marital_status, occupation, race, sex, native_country,
       age, capital_gain, capital_loss, hours_per_week, label,
       count(*) FILTER (origin = 'test') - count(*) FILTER (origin = 'train') AS n_remaining,
       count(*) FILTER (origin = 'train') = 0 AS never_in_train
FROM cleaned_records
GROUP BY ALL
HAVING n_remaining > 0
