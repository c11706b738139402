-- Each entry of the score log once, with its score of class 1 if that is a probability.
SELECT DISTINCT *, CASE WHEN probability[2] BETWEEN 0 AND 1 THEN probability[2] END AS score1,
       indexed_label IS NOT NULL AND prediction IS NOT NULL AS is_judged
FROM score_log
