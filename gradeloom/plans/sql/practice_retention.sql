WITH months AS (
    SELECT DISTINCT student_id, date_trunc('month', make_timestamp(epoch_us(taken_at)))::DATE AS month_start
    FROM sittings
    WHERE student_id IS NOT NULL
), starts AS (
    SELECT student_id, min(month_start) AS first_month FROM months GROUP BY student_id
), calendar AS (
    SELECT *, unnest(generate_series(first_month, (SELECT max(month_start) FROM months), INTERVAL 1 MONTH))::DATE AS month_start
    FROM starts
)
SELECT first_month, month_start, count(months.student_id) AS n_active, count(*) AS n_starters,
    n_active / n_starters AS share_active
FROM calendar LEFT JOIN months USING (student_id, month_start)
GROUP BY first_month, month_start
