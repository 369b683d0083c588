WITH counts AS (
    SELECT school_id, math_score, count(*) AS n FROM students WHERE math_score IS NOT NULL GROUP BY ALL
), everyone AS (
    SELECT DISTINCT math_score AS x, cume_dist() OVER (ORDER BY math_score) AS share
    FROM students WHERE math_score IS NOT NULL
), gaps AS (
    SELECT school_id, sum(n)::BIGINT AS n_scored,
           abs(sum(if(math_score <= point.x, n, 0)) / sum(n) - point.share) AS gap
    FROM (SELECT *, unnest((SELECT list(everyone) FROM everyone)) AS point FROM counts)
    GROUP BY school_id, point
)
SELECT school_id, n_scored, max(gap) AS ks_distance FROM gaps GROUP BY school_id, n_scored
