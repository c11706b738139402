-- uses: parsed_values, request_cases
WITH training AS (
    SELECT field_name, category, count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS share
    FROM parsed_values
    WHERE origin = 'train' AND NOT is_numeric AND field_name != 'label'
    GROUP BY field_name, category
), dated AS (
    SELECT DISTINCT request_id AS id, date_trunc('month', requested_at)::DATE AS month_start
    FROM census_requests
    WHERE requested_at IS NOT NULL
), months AS (
    SELECT month_start, count(*) AS n_requests FROM dated GROUP BY month_start
), sides AS (
    SELECT month_start, field_name, value AS category, 1 AS n, 0 AS share
    FROM request_cases JOIN dated USING (id)
    WHERE field_name IN (SELECT field_name FROM training)
    UNION ALL
    SELECT unnest((SELECT list(month_start) FROM months)), field_name, category, 0, share FROM training
), compared AS (
    SELECT month_start, field_name, category, sum(n) AS n, sum(share) AS share FROM sides GROUP BY ALL
)
SELECT month_start, field_name, n_requests, coalesce(sum(n) FILTER (share = 0), 0)::BIGINT AS n_unseen,
       sum(abs(n / n_requests - share)) / 2 AS distance
FROM compared JOIN months USING (month_start)
GROUP BY ALL
