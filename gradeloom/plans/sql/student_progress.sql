WITH marked AS (SELECT DISTINCT * FROM sittings WHERE student_id IS NOT NULL AND score IS NOT NULL), steps AS (
    SELECT *, lag(score::BIGINT) OVER in_order - score AS fall,
           (epoch_us(taken_at) - first(epoch_us(taken_at)) OVER in_order) / 86400e6 AS days
    FROM marked
    WINDOW in_order AS (PARTITION BY student_id, subject ORDER BY taken_at, sitting_id)
)
SELECT student_id, subject, count(*) AS n_sittings, first(score ORDER BY taken_at, sitting_id) AS first_score,
       last(score ORDER BY taken_at, sitting_id) AS last_score, last_score::BIGINT - first_score AS gain,
       greatest(max(fall), 0) AS largest_drop,
       CASE WHEN max(days) > 0 THEN regr_slope(score, days) END AS points_per_day
FROM steps
GROUP BY student_id, subject
HAVING n_sittings >= 2
