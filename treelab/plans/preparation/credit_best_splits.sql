WITH accounts AS (
    SELECT DISTINCT * FROM credit_accounts WHERE default_payment_next_month IN (0, 1)
), counts AS (
    SELECT field_name, value, count(*) AS n, sum(default_payment_next_month) AS defaults
    FROM (UNPIVOT accounts ON COLUMNS(* EXCLUDE (account_id, default_payment_next_month))
          INTO NAME field_name VALUE value)
    GROUP BY ALL
), cuts AS (
    SELECT field_name, (value::DOUBLE + lead(value) OVER upward) / 2 AS threshold,
           (sum(n) OVER upward)::BIGINT AS n_left, sum(defaults) OVER upward AS defaults_left,
           (sum(n) OVER field)::BIGINT AS n_accounts, sum(defaults) OVER field AS defaults_all
    FROM counts
    WINDOW upward AS (PARTITION BY field_name ORDER BY value), field AS (PARTITION BY field_name)
), gains AS (
    SELECT *, defaults_all / n_accounts AS p, defaults_left / n_left AS p_left,
           (defaults_all - defaults_left) / (n_accounts - n_left) AS p_right,
           2 * p * (1 - p) - n_left / n_accounts * 2 * p_left * (1 - p_left)
               - (1 - n_left / n_accounts) * 2 * p_right * (1 - p_right) AS gain
    FROM cuts
    WHERE threshold IS NOT NULL
), best AS (
    SELECT * FROM gains QUALIFY gain >= max(gain) OVER (PARTITION BY field_name) - 1e-12
)
SELECT field_name, n_accounts, threshold, n_left, gain
FROM best
QUALIFY row_number() OVER (PARTITION BY field_name ORDER BY threshold) = 1
