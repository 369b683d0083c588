SELECT school_id, count(math_score) AS n_scored, count(*) FILTER (math_score >= 60) AS n_passed,
       n_passed / n_scored AS pass_rate
FROM students
GROUP BY school_id
HAVING n_scored > 0 AND 100 * n_passed >= 68 * n_scored
