WITH rates AS (
    SELECT school_id, count(*) AS n_scored, count(*) FILTER (math_score >= 60) AS n_passed,
           n_passed / n_scored AS pass_rate, (SELECT avg((math_score >= 60)::INT) FROM students) AS overall_rate,
           2.5758293035489 AS z  -- 99% of a normal distribution lie within z deviations of its mean
    FROM students
    WHERE math_score IS NOT NULL
    GROUP BY school_id
), intervals AS (
    SELECT *, z ^ 2 / n_scored AS k, (pass_rate + k / 2) / (1 + k) AS centre,
           sqrt(k * pass_rate * (1 - pass_rate) + k ^ 2 / 4) / (1 + k) AS margin
    FROM rates
)
SELECT school_id, n_scored, n_passed, pass_rate, overall_rate, centre - margin AS rate_low,
       centre + margin AS rate_high,
       CASE WHEN pass_rate > overall_rate AND rate_low > overall_rate THEN 'above'
            WHEN pass_rate < overall_rate AND rate_high < overall_rate THEN 'below'
            ELSE 'in line' END AS standing
FROM intervals
