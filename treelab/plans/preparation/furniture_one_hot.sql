WITH indexes AS (
    SELECT hand_rest, (row_number() OVER (ORDER BY count(*) DESC, hand_rest) - 1)::INT AS hand_rest_index,
           count(*) OVER () AS n_categories
    FROM furniture
    WHERE hand_rest IS NOT NULL
    GROUP BY hand_rest
)
SELECT rec_number, hand_rest, hand_rest_index,
       [(slot = hand_rest_index)::DOUBLE FOR slot IN range(n_categories - 1)] AS one_hot
FROM furniture LEFT JOIN indexes USING (hand_rest)
