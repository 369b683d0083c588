WITH used AS (
    SELECT student_id, subject, score, make_timestamp(epoch_us(taken_at)) AS taken,
        min(taken) FILTER (score < 60) OVER (PARTITION BY student_id, subject) AS failed_at
    FROM sittings
    WHERE student_id IS NOT NULL AND score IS NOT NULL
), waits AS (
    SELECT subject, min(taken) FILTER (score >= 60 AND taken > failed_at) AS passed_at,
        (coalesce(passed_at, (SELECT max(taken) FROM used))::DATE - failed_at::DATE)::INT AS n_days
    FROM used
    WHERE failed_at IS NOT NULL
    GROUP BY student_id, subject, failed_at
), lengths AS (
    SELECT subject, n_days, (sum(count(*)) OVER (PARTITION BY subject ORDER BY n_days DESC))::BIGINT AS n_waiting,
        count(passed_at) AS n_passed, count(*) - count(passed_at) AS n_open
    FROM waits
    GROUP BY subject, n_days
)
SELECT *, 1 - product(1 - n_passed / n_waiting) OVER (PARTITION BY subject ORDER BY n_days) AS passed_share
FROM lengths
