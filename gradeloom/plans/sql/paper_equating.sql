WITH finals AS (
    SELECT student_id, subject, final
    FROM students UNPIVOT (final FOR subject IN (math_score AS math, reading_score AS reading, writing_score AS writing))
), papers AS (
    SELECT subject, paper_code, count(*) AS n, list(score) AS raws, list(final ORDER BY final) AS finals
    FROM (SELECT DISTINCT * FROM sittings) JOIN finals USING (student_id, subject)
    WHERE paper_code IS NOT NULL AND score BETWEEN 0 AND 100 AND final BETWEEN 0 AND 100
    GROUP BY subject, paper_code
), ranked AS (
    SELECT *, len([1 FOR raw IN raws IF raw = raw_score]) AS n_sittings,
        len([1 FOR raw IN raws IF raw < raw_score]) + n_sittings / 2 AS midrank,
        greatest(1, least(n, midrank + 0.5)) AS place
    FROM papers, range(101) AS possible (raw_score)
)
SELECT subject, paper_code, raw_score::INT AS raw_score, n_sittings, midrank / n AS midrank_share,
    (1 - place % 1) * finals[floor(place)::INT] + place % 1 * finals[ceil(place)::INT] AS equated_score
FROM ranked
