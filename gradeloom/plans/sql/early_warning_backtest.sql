WITH grid AS (
    SELECT day::DATE AS as_of, subject
    FROM generate_series(DATE '2024-10-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS days (day),
        (VALUES ('math'), ('reading'), ('writing')) AS subjects (subject)
), finals AS (
    SELECT student_id, subject, final < 60 AS fails
    FROM students UNPIVOT (final FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), known AS (
    SELECT as_of, student_id, subject, avg(score) < 60 AS warned,
        min(as_of) FILTER (avg(score) < 60) OVER (PARTITION BY student_id, subject) AS first_warning
    FROM (SELECT DISTINCT * FROM sittings WHERE score IS NOT NULL) JOIN grid USING (subject)
    WHERE epoch_us(greatest(taken_at, reported_at)) < epoch_us(as_of)
    GROUP BY as_of, student_id, subject
)
SELECT as_of, subject, count(warned) AS n_known, count(*) FILTER (warned) AS n_warned,
    count(*) FILTER (as_of = first_warning) AS n_first_warned, count(*) FILTER (warned AND fails) AS n_caught,
    count(*) FILTER (warned IS NOT TRUE AND fails) AS n_missed, n_caught / nullif(n_warned, 0) AS warning_precision,
    n_caught / nullif(n_caught + n_missed, 0) AS warning_recall
FROM grid LEFT JOIN finals USING (subject) LEFT JOIN known USING (as_of, student_id, subject)
GROUP BY as_of, subject
