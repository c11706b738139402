WITH accounts AS (
    SELECT DISTINCT *, count(*) OVER (PARTITION BY account_id) AS n_copies FROM credit_accounts
)
SELECT default_payment_next_month AS label, sum(n_copies)::BIGINT AS n_rows, count(*) AS n_accounts,
       count(*) / (SELECT count(*) FROM accounts) AS account_share,
       avg(limit_bal) AS mean_limit, sum(bill_amt1)::BIGINT AS total_bill
FROM accounts
GROUP BY label
