WITH records AS (
    SELECT shape, to_json([shape, height::VARCHAR, hand_rest]) AS measurement,
           (rec_number::HUGEINT * 7919 % 100 + 100) % 100 < 80 AS is_training
    FROM furniture
), unseen AS (
    SELECT measurement FROM records EXCEPT SELECT measurement FROM records WHERE is_training
)
SELECT shape, count(*) FILTER (is_training) AS n_train, count(*) - n_train AS n_test,
       count(unseen.measurement) AS n_unseen, count(DISTINCT unseen.measurement) AS n_distinct_unseen
FROM records LEFT JOIN unseen USING (measurement)
GROUP BY shape
