WITH spans AS (
    SELECT date_trunc('month', start_date)::DATE AS first, date_trunc('month', completion_date)::DATE AS last
    FROM {{latest_records}} WHERE start_date <= {{report_date}} AND coalesce(completion_date >= start_date, true)
), months AS (
    SELECT unnest(generate_series(min(first), {{report_date}}, INTERVAL 1 MONTH))::DATE AS month_start FROM spans
)
SELECT month_start, (SELECT count(*) FROM spans WHERE first = month_start) AS started,
    (SELECT count(*) FROM spans WHERE last = month_start) AS ended,
    (SELECT count(*) FROM spans WHERE first <= month_start AND coalesce(last >= month_start, true)) AS active
FROM months
