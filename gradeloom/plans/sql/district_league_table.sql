WITH totals AS (
    SELECT *, math_score::BIGINT + reading_score + writing_score AS total_score FROM students
    WHERE total_score IS NOT NULL
), listed AS (
    SELECT school_id, district_id, count(*) AS n_students, sum(total_score) AS points, points / n_students AS mean_total
    FROM totals JOIN schools USING (school_id)
    WHERE district_id IS NOT NULL
    GROUP BY school_id, district_id
    HAVING n_students >= 10
)
SELECT school_id, district_id, n_students, mean_total,
       sum(points) OVER district / sum(n_students) OVER district AS district_mean,
       rank() OVER (district ORDER BY mean_total DESC) AS district_place,
       rank() OVER (ORDER BY mean_total DESC) AS overall_place
FROM listed
WINDOW district AS (PARTITION BY district_id)
