WITH periods AS (
    SELECT * FROM rosters WHERE student_id IS NOT NULL AND coalesce(left_on, joined_on) >= joined_on
), days AS (
    SELECT roster_name, joined_on AS from_day FROM periods
    UNION
    SELECT roster_name, left_on + 1 FROM periods WHERE left_on IS NOT NULL
), presence AS (
    SELECT roster_name, from_day, student_id,
           bool_or(from_day BETWEEN joined_on AND coalesce(left_on, from_day)) AS that_day,
           bool_or(from_day - 1 BETWEEN joined_on AND coalesce(left_on, from_day)) AS day_before
    FROM days JOIN periods USING (roster_name)
    GROUP BY ALL
)
SELECT roster_name, from_day, count(*) FILTER (that_day AND NOT day_before) AS n_joined,
       count(*) FILTER (day_before AND NOT that_day) AS n_left, count(*) FILTER (that_day) AS n_enrolled
FROM presence
GROUP BY roster_name, from_day
HAVING n_joined + n_left > 0
