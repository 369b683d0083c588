WITH repeaters AS (
    SELECT student_id, subject, score, count(*) OVER student AS n, avg(score) OVER student AS own_mean
    FROM (SELECT DISTINCT * FROM sittings WHERE student_id IS NOT NULL AND score IS NOT NULL)
    WINDOW student AS (PARTITION BY student_id, subject)
    QUALIFY n >= 2
), squares AS (
    SELECT subject, count(DISTINCT student_id) AS n_students, count(*) AS n_sittings,
        sum((score - own_mean) ** 2) / (n_sittings - n_students) AS ms_within,
        sum((own_mean - overall_mean) ** 2) / nullif(n_students - 1, 0) AS ms_between,
        (n_sittings - avg(n)) / nullif(n_students - 1, 0) AS typical_n
    FROM (SELECT *, avg(score) OVER (PARTITION BY subject) AS overall_mean FROM repeaters)
    GROUP BY subject
)
SELECT subject, n_students, n_sittings, sqrt(ms_within) AS measurement_error,
    (ms_between - ms_within) / nullif(ms_between + (typical_n - 1) * ms_within, 0) AS reliability
FROM squares
