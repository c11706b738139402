-- uses: parsed_lines
SELECT file_name, file_role, count(*) FILTER (reason IS NULL) AS n_accepted, count(reason) AS n_quarantined,
       avg(age) FILTER (reason IS NULL) AS mean_age
FROM parsed_lines
GROUP BY ALL
