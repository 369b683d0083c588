SELECT school_id, count(DISTINCT sitting_id) AS n_sittings, count(*) - n_sittings AS n_repeats,
    count(DISTINCT sitting_id) FILTER (student_id IS NULL) AS n_without_student,
    count(DISTINCT sitting_id) FILTER (score IS NULL) AS n_unmarked,
    count(DISTINCT sitting_id) FILTER (score NOT BETWEEN 0 AND 100) AS n_out_of_range,
    count(DISTINCT sitting_id) FILTER (reported_at > taken_at + INTERVAL 24 HOURS) AS n_late,
    count(DISTINCT sitting_id) FILTER (reported_at < taken_at) AS n_reported_before_taken
FROM sittings
GROUP BY school_id
