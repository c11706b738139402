-- uses: account_cases as cases, case_scores
-- models: default_tree
WITH leaves AS (
    SELECT leaf_no, score1, count(*) AS n_accounts, sum(limit_bal)::BIGINT AS total_limit,
           count(*) FILTER (default_payment_next_month = 1) AS n_defaults
    FROM (SELECT DISTINCT * FROM credit_accounts) JOIN case_scores ON id = account_id
    WHERE status = 'scored'
    GROUP BY leaf_no, score1
)
SELECT *, (SELECT sum(n_defaults) FROM leaves riskier WHERE riskier.score1 >= leaves.score1)
          / nullif((SELECT sum(n_defaults) FROM leaves), 0) AS captured_share
FROM leaves
