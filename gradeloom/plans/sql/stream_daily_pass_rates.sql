WITH once AS (SELECT DISTINCT * FROM sittings)
SELECT (taken_at AT TIME ZONE 'UTC')::DATE AS exam_day, subject, count(*) AS n_sittings, count(score) AS n_scored,
       count(*) FILTER (reported_at > taken_at + INTERVAL 24 HOUR) AS n_late, avg(score) AS mean_score,
       avg((score >= 60)::INT) AS pass_rate
FROM once
GROUP BY exam_day, subject
