WITH once AS (SELECT DISTINCT * FROM sittings), months AS (
    SELECT school_id, subject, date_trunc('month', taken_at AT TIME ZONE 'UTC')::DATE AS month_start,
           count(*) AS n_scored, sum(score) AS points, avg(score) AS mean_score
    FROM once WHERE score IS NOT NULL GROUP BY ALL
)
SELECT school_id, subject, month_start, n_scored, mean_score,
       CASE WHEN lag(month_start) OVER calendar = month_start - INTERVAL 1 MONTH
            THEN mean_score - lag(mean_score) OVER calendar END AS mean_change,
       sum(points) OVER quarter / sum(n_scored) OVER quarter AS three_month_mean
FROM months
WINDOW calendar AS (PARTITION BY school_id, subject ORDER BY month_start),
       quarter AS (PARTITION BY school_id, subject ORDER BY month_start RANGE INTERVAL 2 MONTH PRECEDING)
