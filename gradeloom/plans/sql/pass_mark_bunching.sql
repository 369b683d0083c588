WITH bands AS (
    SELECT school_id, count(*) FILTER (score BETWEEN 54 AND 56) + 0.5::DOUBLE AS below,
        count(*) FILTER (score BETWEEN 57 AND 59) AS n_narrow_fails,
        count(*) FILTER (score BETWEEN 60 AND 62) AS n_narrow_passes,
        count(*) FILTER (score BETWEEN 63 AND 65) + 0.5::DOUBLE AS above,
        n_narrow_fails + n_narrow_passes AS n_near,
        cbrt(above) / (cbrt(above) + cbrt(below)) AS expected_share,
        n_near * expected_share * (1 - expected_share) AS binomial
    FROM students UNPIVOT (score FOR subject IN (math_score, reading_score, writing_score))
    GROUP BY school_id
)
SELECT school_id, n_narrow_fails, n_narrow_passes, expected_share,
    (n_narrow_passes - n_near * expected_share) / sqrt(binomial + binomial ** 2 * (1 / below + 1 / above) / 9) AS z_score
FROM bands
WHERE n_near > 0
