WITH mixes AS (
    SELECT district_id, count(*) FILTER (lunch = 'standard') AS a, count(*) FILTER (lunch = 'free/reduced') AS b
    FROM students JOIN schools USING (school_id)
    WHERE district_id IS NOT NULL AND lunch IN ('standard', 'free/reduced')
    GROUP BY district_id, school_id
), shares AS (
    SELECT *, a / nullif(sum(a) OVER district, 0) - b / nullif(sum(b) OVER district, 0) AS imbalance
    FROM mixes
    WINDOW district AS (PARTITION BY district_id)
)
SELECT district_id, sum(a)::BIGINT AS n_standard, sum(b)::BIGINT AS n_reduced, count(*) AS n_schools,
       sum(abs(imbalance)) / 2 AS dissimilarity
FROM shares
GROUP BY district_id
