WITH once AS (SELECT DISTINCT * FROM sittings), windowed AS (
    SELECT district_id, score,
           date_trunc('week', taken_at AT TIME ZONE 'UTC') - to_days(unnest([0, 7, 14, 21])) AS monday
    FROM once LEFT JOIN schools USING (school_id)
    WHERE score IS NOT NULL
)
SELECT district_id, monday AT TIME ZONE 'UTC' AS window_start,
       (monday + INTERVAL 28 DAY) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS n_scored, count(*) FILTER (score >= 60) AS n_passed, avg(score) AS mean_score
FROM windowed
GROUP BY district_id, monday
