WITH results AS (
    SELECT * FROM students UNPIVOT INCLUDE NULLS
        (score FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
)
SELECT subject, least(score // 10 + 1, 10) AS bin_no, 10 * (bin_no - 1) AS bin_lo, 10 * bin_no AS bin_hi,
       count(*) AS n_scores
FROM results
WHERE score BETWEEN 0 AND 100
GROUP BY subject, bin_no
