"""Test the models against brute-force, row-level reference implementations or held-out accuracy."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gradeloom.models import risk, sparse, tree, value_added, weighting
from gradeloom.plans import audits, comparisons, practice, predictions, schools
from gradeloom.sources import scratch
from gradeloom.sources.local import create_local_df
from gradeloom.sources.schemas import ATTRIBUTES, SCORES
from gradeloom.sources.tables import read_table
from tests.support import (
    assert_rows,
    group_records,
    read_distinct_sittings,
    read_records,
    collect_sorted_rows,
    write_tables,
)

SUBJECTS = dict(zip(("math", "reading", "writing"), SCORES))


def traits(student):
    return {
        "female": student["gender"] == "female",
        "reduced_lunch": student["lunch"] == "free/reduced",
        "prepared": student["test_prep"] == "completed",
        "parent_degree": student["parent_education"]
        in ("bachelor", "master", "doctorate"),
    }


def read_scored_students(data_dir, *score_cols):
    return [
        s
        for s in read_records(data_dir, "students")
        if all(s[score] is not None for score in score_cols)
    ]


def to_score_matrix(students):
    return np.array([[s[score] for score in SCORES] for s in students], float).reshape(
        -1, 3
    )


def write_students_table(directory, *records):
    return write_tables(
        directory,
        students=[{"student_id": i, **record} for i, record in enumerate(records)],
    )


def test_regression_matches_row_level_least_squares(spark, data_dir):
    terms = ["intercept", "female", "reduced_lunch", "prepared", "parent_degree"]
    expected = []
    for subject, score in SUBJECTS.items():
        students = read_scored_students(data_dir, score)
        estimates = std_errors = [None] * 5
        if students:
            x = np.array([[1, *traits(s).values()] for s in students], float)
            estimates, rss = np.linalg.lstsq(
                x, np.array([s[score] for s in students], float)
            )[:2]
            std_errors = np.sqrt(
                rss / (len(students) - 5) * np.linalg.inv(x.T @ x).diagonal()
            )
        expected += [
            (subject, term, len(students), *fit)
            for term, *fit in zip(terms, estimates, std_errors)
        ]
    assert_rows(predictions.score_regression(spark, data_dir), expected)


def test_regression_returns_null_estimates_for_collinear_terms(spark, tmp_path):
    labels = product(["free/reduced", None], ["completed", None], ["master", None])
    female_students = [
        {
            "gender": "female",
            "lunch": lunch,
            "test_prep": prep,
            "parent_education": education,
            "math_score": 50 + i,
        }
        for i, (lunch, prep, education) in enumerate(labels)
    ]
    rows = collect_sorted_rows(
        predictions.score_regression(
            spark, write_students_table(tmp_path, *female_students)
        )
    )
    assert {row[2:] for row in rows if row[0] == "math"} == {(8, None, None)}


def test_imputation_matches_one_fit_per_missingness_pattern(spark, data_dir):
    complete = to_score_matrix(read_scored_students(data_dir, *SCORES))
    expected = []
    for student in read_records(data_dir, "students"):
        observed = [
            index for index, score in enumerate(SCORES) if student[score] is not None
        ]
        for index, subject in enumerate(SUBJECTS):
            if index not in observed:
                centred = complete - complete.mean(axis=0)
                slopes = np.linalg.lstsq(centred[:, observed], centred[:, index])[0]
                offsets = [student[SCORES[j]] - complete[:, j].mean() for j in observed]
                estimate = complete[:, index].mean() + slopes @ offsets
                expected.append(
                    (student["student_id"], subject, len(observed), estimate)
                )
    assert_rows(predictions.impute_by_regression(spark, data_dir), expected)


def test_imputation_is_null_only_where_the_fit_is_not_unique(spark, tmp_path):
    triples = [
        (10, 20, 40),
        (20, 30, 60),
        (30, 40, 80),
        (None, 50, 100),
        (None, 50, None),
    ]
    data_dir = write_students_table(
        tmp_path, *(dict(zip(SCORES, triple)) for triple in triples)
    )
    expected = [(3, "math", 2, None), (4, "math", 1, 40.0), (4, "writing", 1, 100.0)]
    assert_rows(predictions.impute_by_regression(spark, data_dir), expected)


def test_principal_components_match_covariance_eigenvectors(spark, data_dir):
    points = to_score_matrix(read_scored_students(data_dir, *SCORES))
    expected = []
    if len(points):
        _, singular_values, vectors = np.linalg.svd(
            points - points.mean(axis=0), full_matrices=False
        )
        variances = singular_values**2 / (len(points) - 1)
        for component, (variance, vector) in enumerate(
            zip(variances, vectors), start=1
        ):
            expected.append(
                (
                    component,
                    variance,
                    variance / variances.sum(),
                    *vector * np.sign(max(vector, key=abs)),
                )
            )
    assert_rows(predictions.score_components(spark, data_dir), expected)


def test_constant_scores_have_no_principal_components(spark, tmp_path):
    assert predictions.score_components(
        spark, write_students_table(tmp_path, *[dict.fromkeys(SCORES, 7)] * 3)
    ).isEmpty()


def test_clusters_converge_and_outperform_total_score_quartiles(spark, data_dir):
    students = sorted(
        read_scored_students(data_dir, *SCORES),
        key=lambda s: (sum(map(s.get, SCORES)), s["student_id"]),
    )
    result = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            predictions.score_profile_clusters(spark, data_dir)
        )
    }
    assert set(result) == {s["student_id"] for s in students}
    if not students:
        return
    clusters = sorted(set(result.values()))
    assert [row[0] for row in clusters] == [1, 2, 3, 4]
    points = to_score_matrix(students)
    centroids = np.array(clusters)[:, 1:]
    assignments = np.array([result[s["student_id"]][0] - 1 for s in students])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.all(np.diff(centroids.sum(axis=1)) > 0)
    assert np.array_equal(distances.argmin(axis=1), assignments)
    assert all(
        np.abs(points[assignments == index].mean(axis=0) - centroids[index]).max()
        <= 0.25
        for index in range(4)
    )
    baseline_inertia = sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in np.array_split(points, 4)
    )
    assert distances.min(axis=1).sum() <= baseline_inertia


@pytest.mark.parametrize("n_points", [1, 3, 4])
def test_up_to_k_distinct_points_get_separate_clusters(spark, tmp_path, n_points):
    equal_total_points = [
        dict(zip(SCORES, (shift, 10 - shift, 5))) for shift in range(n_points)
    ]
    rows = collect_sorted_rows(
        predictions.score_profile_clusters(
            spark, write_students_table(tmp_path, *equal_total_points * 3)
        )
    )
    assert {row[1] for row in rows} == set(range(1, n_points + 1))
    assert {row[2:] for row in rows} == {
        tuple(point.values()) for point in equal_total_points
    }


def reference_raking_weights(students, iterations):
    weights = {s["student_id"]: 1.0 for s in students if s["math_score"] is not None}
    for attribute in ("gender", "lunch", "parent_education") * iterations:
        for cohort in group_records(students, attribute).values():
            scored_ids = [s["student_id"] for s in cohort if s["student_id"] in weights]
            total_weight = sum(weights[student] for student in scored_ids)
            weights |= {
                student: weights[student] * len(cohort) / total_weight
                for student in scored_ids
            }
    return list(weights.items())


def test_absence_weights_match_row_level_raking(spark, data_dir):
    assert_rows(
        predictions.absence_weights(spark, data_dir),
        reference_raking_weights(read_records(data_dir, "students"), 10),
    )


@pytest.mark.parametrize(
    "job", [predictions.absence_weights, practice.paper_difficulty]
)
def test_iterative_jobs_do_not_accumulate_scratch_tables(
    spark, small_dir, job, tmp_path, monkeypatch
):
    # Other applications also write to the shared directory, so count tables in an isolated one.
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    assert not job(spark, small_dir, iterations=4).isEmpty()
    assert 1 <= len(list(tmp_path.glob("*/scratch-*"))) <= 2


def test_fit_raises_on_non_convergence(spark, small_dir, monkeypatch):
    monkeypatch.setattr(weighting, "MAX_NEWTON_STEPS", 1)
    monkeypatch.setattr(sparse, "MAX_STEPS", 1)
    for job in (comparisons.prep_effect_weighted, schools.school_value_added):
        with pytest.raises(ArithmeticError, match="did not converge"):
            job(spark, small_dir)


def fit_additive_model(labels, values):
    dummies = [
        [label == level for label in column]
        for column in zip(*labels)
        for level in set(column)
    ]
    design = np.array(dummies, float).T
    return design @ np.linalg.lstsq(design, np.array(values, float))[0]


def test_value_added_matches_least_squares_on_dummies(spark, data_dir):
    students = read_scored_students(data_dir, *SCORES)
    totals = to_score_matrix(students).sum(axis=1)
    fits = (
        fit_additive_model(
            [[s[name] for name in ATTRIBUTES[:4]] for s in students], totals
        )
        if students
        else []
    )
    rows = [
        {**s, "total": total, "fit": fit}
        for s, total, fit in zip(students, totals, fits)
    ]
    means = [
        (
            school,
            len(cohort),
            fmean(s["total"] for s in cohort),
            fmean(s["fit"] for s in cohort),
        )
        for school, cohort in group_records(rows, "school_id").items()
    ]
    assert_rows(
        schools.school_value_added(spark, data_dir),
        [(*row, row[2] - row[3]) for row in means],
        1e-7,
    )


def test_additive_fit_with_nested_and_null_labels(spark):
    rows = [
        (n, "xyz"[n % 3], [None, "u", "u"][n % 3], [None, ""][n % 5 < 2], n * n % 17)
        for n in range(30)
    ]
    df = create_local_df(spark, rows, "id int, a string, b string, c string, score int")
    fitted_df = value_added.with_additive_fit(df, ["a", "b", "c"], "score").select(
        "id", "fitted"
    )
    assert_rows(
        fitted_df,
        list(
            enumerate(
                fit_additive_model([row[1:4] for row in rows], [row[4] for row in rows])
            )
        ),
    )


def test_shrunken_means_match_row_level_em_fit(spark, data_dir):
    cohorts = group_records(
        (
            s
            for s in read_scored_students(data_dir, "math_score")
            if s["school_id"] is not None
        ),
        "school_id",
    )
    scores = [
        np.array([s["math_score"] for s in cohort], float)
        for cohort in cohorts.values()
    ]
    expected = []
    if scores:
        n = np.array([len(x) for x in scores])
        raw_means = np.array([x.mean() for x in scores])
        all_scores = np.hstack(scores)
        grand_mean = all_scores.mean()
        between_var = all_scores.var() / 2
        within_var = all_scores.var() / 2
        for _ in range(20):
            reliability = n * between_var / (n * between_var + within_var)
            shrunken = grand_mean + reliability * (raw_means - grand_mean)
            posterior_var = between_var * (1 - reliability)
            grand_mean = shrunken.mean()
            between_var = ((shrunken - grand_mean) ** 2 + posterior_var).mean()
            within_var = (
                (all_scores - shrunken.repeat(n)) ** 2 + posterior_var.repeat(n)
            ).mean()
        expected = list(zip(cohorts, n, raw_means, reliability, shrunken))
    assert_rows(schools.shrunken_school_means(spark, data_dir), expected)


def test_constant_scores_give_zero_school_reliability(spark, tmp_path):
    data_dir = write_students_table(
        tmp_path, *({"school_id": i % 7, "math_score": 73} for i in range(23))
    )
    assert {
        row[2:]
        for row in collect_sorted_rows(schools.shrunken_school_means(spark, data_dir))
    } == {(73.0, 0.0, 73.0)}


def reference_alternating_means(data_dir, iterations):
    sittings = [
        s
        for s in read_distinct_sittings(data_dir)
        if None not in (s["student_id"], s["paper_code"], s["score"])
    ]
    by_student = group_records(sittings, "subject", "student_id")
    by_paper = group_records(sittings, "subject", "paper_code")
    ease = dict.fromkeys(by_paper, 0.0)
    for _ in range(iterations):
        ability = {
            student: fmean(
                s["score"] - ease[s["subject"], s["paper_code"]] for s in group
            )
            for student, group in by_student.items()
        }
        ease = {
            paper: fmean(
                s["score"] - ability[s["subject"], s["student_id"]] for s in group
            )
            for paper, group in by_paper.items()
        }
    return [
        (*paper, len(group), fmean(s["score"] for s in group), ease[paper])
        for paper, group in by_paper.items()
    ]


def test_paper_ease_matches_alternating_means(spark, data_dir):
    assert_rows(
        practice.paper_difficulty(spark, data_dir),
        reference_alternating_means(data_dir, 10),
    )


def test_tutoring_effect_matches_least_squares_on_dummies(spark, data_dir):
    enrolments = [
        r
        for r in read_records(data_dir, "rosters")
        if r["roster_name"] == "tutoring" and r["joined_on"]
    ]
    start_dates = {
        student: min(r["joined_on"] for r in group)
        for student, group in group_records(enrolments, "student_id").items()
    }
    by_subject = group_records(
        (
            s
            for s in read_distinct_sittings(data_dir)
            if None not in (s["student_id"], s["score"])
        ),
        "subject",
    )
    expected = [
        (subject, 0, 0, None, None) for subject in SUBJECTS if subject not in by_subject
    ]
    for subject in SUBJECTS.keys() & by_subject:
        days, students = zip(
            *((s["taken_at"].date(), s["student_id"]) for s in by_subject[subject])
        )
        tutored = np.array(
            [
                student in start_dates and day >= start_dates[student]
                for student, day in zip(students, days)
            ]
        )
        months = np.array([12 * day.year + day.month for day in days])
        student_idx = np.unique(students, return_inverse=True)[1]
        columns = [
            [s["score"] for s in by_subject[subject]],
            tutored,
            *(months == month for month in set(months)),
        ]
        y, *terms = (
            column
            - (np.bincount(student_idx, column) / np.bincount(student_idx))[student_idx]
            for column in columns
        )
        design = np.array(terms).T
        coefficients = np.linalg.lstsq(design, y)[0]
        x = (
            design[:, 0]
            - design[:, 1:] @ np.linalg.lstsq(design[:, 1:], design[:, 0])[0]
        )
        std_error = np.linalg.norm(
            np.bincount(student_idx, x * (y - design @ coefficients))
        ) / (x @ x)
        expected.append((subject, len(y), tutored.sum(), coefficients[0], std_error))
    assert_rows(practice.tutoring_effect(spark, data_dir), expected, 1e-7)


def test_release_suppresses_quasi_identifiers_until_k_anonymous(
    spark, data_dir, tmp_path
):
    districts = {
        school["school_id"]: school["district_id"]
        for school in read_records(data_dir, "schools")
    }
    remaining = [
        {**s, "district_id": districts.get(s["school_id"])}
        for s in read_records(data_dir, "students")
    ]
    released = []
    for n_hidden in range(8):
        groups = group_records(
            ({**s, "n_hidden": n_hidden} for s in remaining),
            "n_hidden",
            *audits.SUPPRESSION_ORDER[n_hidden:],
        )
        suppressed = dict.fromkeys(audits.SUPPRESSION_ORDER[:n_hidden])
        released += [
            s | suppressed
            for group in groups.values()
            if len(group) >= 5
            for s in group
        ]
        remaining = [s for group in groups.values() if len(group) < 5 for s in group]
    result = audits.anonymous_release(spark, data_dir, output=str(tmp_path))
    columns = ["school_id", "district_id", *ATTRIBUTES, *SCORES, "n_hidden"]
    assert spark.read.parquet(str(tmp_path / "records")).columns == columns
    assert_rows(result, [tuple(s[name] for name in columns) for s in released])
    assert_rows(spark.read.parquet(str(tmp_path / "withheld")), [(len(remaining),)])


def reference_weighted_effects(students, propensities):
    rows = []
    for subject, score in SUBJECTS.items():
        by_treatment = defaultdict(list)
        for student, p in zip(students, propensities):
            if student.get(score) is not None:
                weight = 1 / (p if student["test_prep"] == "completed" else 1 - p)
                by_treatment[student["test_prep"]].append((student[score], weight))
        a, b = (
            fmean(*zip(*by_treatment[label])) if by_treatment[label] else None
            for label in ("completed", "none")
        )
        rows.append((subject, a, b, None if None in (a, b) else a - b))
    return rows


def test_weighted_effect_matches_row_level_logistic_regression(spark, data_dir):
    students = [
        s
        for s in read_records(data_dir, "students")
        if s["test_prep"] in ("completed", "none")
    ]
    encoded = np.array([[1, *traits(s).values()] for s in students], float).reshape(
        -1, 5
    )
    x = encoded[:, [0, 1, 2, 4]]
    y = encoded[:, 3]
    coefficients = np.zeros(4)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ coefficients))
        coefficients += np.linalg.pinv(x.T * (p * (1 - p)) @ x) @ x.T @ (y - p)
    assert_rows(
        comparisons.prep_effect_weighted(spark, data_dir),
        reference_weighted_effects(students, p),
    )


def test_weighted_effect_uses_limiting_propensities_under_separation(spark, tmp_path):
    cohorts = [
        ("female", None, "completed", 3, 1),
        ("female", "free/reduced", "completed", 2, 1),
    ]
    cohorts += [("male", None, "completed", 1, 1 / 4), ("male", None, "none", 3, 1 / 4)]
    cohorts += [
        ("male", "free/reduced", "completed", 2, 2 / 3),
        ("male", "free/reduced", "none", 1, 2 / 3),
    ]
    rows = [
        (gender, lunch, prep, p)
        for gender, lunch, prep, size, p in cohorts
        for _ in range(size)
    ]
    students = [
        {"gender": gender, "lunch": lunch, "test_prep": prep, "math_score": 7 * i}
        for i, (gender, lunch, prep, _) in enumerate(rows)
    ]
    result = comparisons.prep_effect_weighted(
        spark, write_students_table(tmp_path, *students)
    )
    assert_rows(result, reference_weighted_effects(students, [row[3] for row in rows]))


def test_failure_rules_match_brute_force_enumeration(spark, data_dir):
    expected = []
    for subject, score in SUBJECTS.items():
        students = read_scored_students(data_dir, score)
        base_rate = Fraction(sum(s[score] < 60 for s in students), len(students) or 1)
        for rule_cols in (
            cols for length in (1, 2, 3) for cols in combinations(ATTRIBUTES, length)
        ):
            for cohort in group_records(students, *rule_cols).values():
                labels = [
                    cohort[0][name] if name in rule_cols else None
                    for name in ATTRIBUTES
                ]
                rate = Fraction(sum(s[score] < 60 for s in cohort), len(cohort))
                is_rule = labels.count(None) == len(ATTRIBUTES) - len(rule_cols)
                if (
                    is_rule
                    and 100 * len(cohort) >= len(students)
                    and rate / base_rate >= Fraction(5, 4)
                ):
                    metrics = (
                        len(cohort),
                        rate * len(cohort),
                        float(rate),
                        float(rate / base_rate),
                    )
                    expected.append((subject, *labels, *metrics))
    assert_rows(predictions.failure_rules(spark, data_dir), expected)


def test_forecast_covers_students_with_practice_scores(spark, data_dir):
    sittings_by_student = group_records(
        (
            s
            for s in read_distinct_sittings(data_dir)
            if s["subject"] == "math" and s["score"] is not None
        ),
        "student_id",
    )
    expected = [
        (
            s["student_id"],
            s["math_score"],
            fmean(sitting["score"] for sitting in sittings_by_student[s["student_id"]]),
        )
        for s in read_scored_students(data_dir, "math_score")
        if s["student_id"] in sittings_by_student
    ]
    rows = collect_sorted_rows(predictions.final_score_forecast(spark, data_dir))
    assert_rows([row[:3] for row in rows], expected)
    assert all(1 <= fold <= 5 and np.isfinite(forecast) for *_, fold, forecast in rows)


def test_held_out_forecast_outperforms_linear_fit_on_practice_mean(spark, sample_dir):
    _, actual, mean, fold, forecast = np.array(
        collect_sorted_rows(predictions.final_score_forecast(spark, sample_dir))
    ).T
    assert all(0.15 < np.mean(fold == fold_no) < 0.25 for fold_no in range(1, 6))
    assert np.mean((forecast - actual) ** 2) < np.mean(
        (np.polyval(np.polyfit(mean, actual, 1), mean) - actual) ** 2
    )


def test_forecast_has_no_target_leakage_from_held_out_fold(spark, small_dir, tmp_path):
    def forecast_first_fold(data_dir):
        forecasts = predictions.final_score_forecast(spark, data_dir)
        return collect_sorted_rows(
            forecasts.filter("fold_no = 1").select("student_id", "forecast")
        )

    baseline = forecast_first_fold(small_dir)
    students = [
        {**s, **dict.fromkeys(SCORES, 0)} if s["student_id"] in dict(baseline) else s
        for s in read_records(small_dir, "students")
    ]
    altered_dir = write_tables(
        tmp_path, students=students, sittings=read_records(small_dir, "sittings")
    )
    assert_rows(forecast_first_fold(altered_dir), baseline)


def test_forecast_stays_in_range_with_outlier_practice_score(
    spark, small_dir, tmp_path
):
    students = read_scored_students(small_dir, "math_score")
    outlier = {
        "sitting_id": 0,
        "student_id": students[0]["student_id"],
        "subject": "math",
        "score": 2**31 - 1,
    }
    data_dir = write_tables(
        tmp_path,
        students=students,
        sittings=[outlier, *read_records(small_dir, "sittings")],
    )
    actual_scores = [s["math_score"] for s in students]
    forecasts = [
        row[-1]
        for row in collect_sorted_rows(
            predictions.final_score_forecast(spark, data_dir)
        )
    ]
    assert min(actual_scores) <= min(forecasts) <= max(forecasts) <= max(actual_scores)


def test_risk_model_is_calibrated_and_outperforms_cohort_fail_rates(spark, data_dir):
    result = {
        row[0]: row[1:]
        for row in collect_sorted_rows(predictions.pass_risk_model(spark, data_dir))
    }
    train_rows = [
        {**s, "failed": min(s[score] for score in SCORES) < 60}
        for s in read_scored_students(data_dir, *SCORES)
    ]
    outcomes = dict.fromkeys(
        s["student_id"] for s in read_records(data_dir, "students")
    )
    outcomes |= {s["student_id"]: s["failed"] for s in train_rows}
    assert {student: failed for student, (failed, _) in result.items()} == outcomes
    assert all(0 < probability < 1 for _, probability in result.values())
    if not train_rows:
        return

    def log_loss(student, probability):
        return -np.log(probability if student["failed"] else 1 - probability)

    fail_rates = {
        key: fmean(s["failed"] for s in cohort)
        for key, cohort in group_records(train_rows, "lunch", "test_prep").items()
    }
    risks = [result[s["student_id"]][1] for s in train_rows]
    assert fmean(risks) == pytest.approx(
        fmean(s["failed"] for s in train_rows), abs=0.005
    )
    assert sum(map(log_loss, train_rows, risks)) < sum(
        log_loss(s, fail_rates[s["lunch"], s["test_prep"]]) for s in train_rows
    )


def test_saved_risk_model_is_reused_and_handles_unseen_labels(
    spark, small_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    first_student = read_records(small_dir, "students")[0]
    risks = {
        row[0]: row[2]
        for row in collect_sorted_rows(
            predictions.pass_risk_model(spark, small_dir, output=model_path)
        )
    }
    seen_labels = {name: first_student[name] for name in ATTRIBUTES}
    unseen_labels = dict.fromkeys(ATTRIBUTES, "unseen")
    new_data_dir = write_students_table(tmp_path, seen_labels, unseen_labels)
    (*_, seen_risk), (*_, unseen_risk) = collect_sorted_rows(
        predictions.pass_risk_model(spark, new_data_dir, output=model_path)
    )
    assert seen_risk == risks[first_student["student_id"]]
    assert 0 < unseen_risk < 1
    with pytest.raises(FileExistsError):
        risk.train_risk_model(
            read_table(spark, small_dir, "students"), lit(True), [["lunch"]], model_path
        )


def impurity(results):
    return len(results) - sum(
        n * n for n in Counter(r["grade"] for r in results).values()
    ) / len(results)


def test_every_tree_split_minimizes_impurity(spark, awkward_dir):
    attributes = ["gender", "lunch", "test_prep"]
    results = [
        {**s, "grade": str(min(s["math_score"] // 20, 5))}
        for s in read_scored_students(awkward_dir, "math_score")
    ]
    counts = [
        (*key, len(cohort))
        for key, cohort in group_records(results, *attributes, "grade").items()
    ]
    counts_df = create_local_df(
        spark,
        counts,
        "gender string, lunch string, test_prep string, grade string, count bigint",
    )
    model = tree.grow_tree(counts_df, attributes, "grade", depth=2, min_leaf_share=0.05)
    assert set(model.splits) == {1, 2, 3}

    def split_rows(rows, attribute, label):
        return [r for r in rows if r[attribute] == label], [
            r for r in rows if r[attribute] != label
        ]

    rows_by_node = {1: results}
    for node, split in sorted(model.splits.items()):
        rows = rows_by_node[node]
        candidates = [
            split_rows(rows, name, label)
            for name in attributes
            for label in group_records(rows, name)
        ]
        valid_splits = [
            candidate
            for candidate in candidates
            if min(map(len, candidate)) >= 0.05 * len(results)
        ]
        rows_by_node[2 * node], rows_by_node[2 * node + 1] = children = split_rows(
            rows, split.attribute, split.label
        )
        assert sum(map(impurity, children)) == pytest.approx(
            min(sum(map(impurity, candidate)) for candidate in valid_splits)
        )
        assert split.gain == pytest.approx(
            impurity(rows) - sum(map(impurity, children))
        )


def test_tree_report_recovers_known_rule(spark, tmp_path):
    records = [{"lunch": None, "math_score": 30}] * 4 + [
        {"lunch": "standard", "math_score": 80}
    ] * 6
    students = [
        dict(record, student_id=i, gender="fm"[i % 2])
        for i, record in enumerate(records)
    ]
    scale = [{"grade": "F", "lo": 0, "hi": 60}, {"grade": "P", "lo": 60, "hi": 101}]
    report = predictions.grade_decision_tree(
        spark, write_tables(tmp_path, students=students, grade_scale=scale)
    )
    assert_rows(
        report.filter("part = 'rule' OR importance > 0"),
        [
            ("rule", 1, "lunch is 'standard'", 6, "P", 1.0, None),
            ("rule", 2, "lunch is not 'standard'", 4, "F", 1.0, None),
            ("attribute", 1, "lunch", None, None, None, 1.0),
        ],
    )


def test_tree_report_accounts_for_every_graded_result(spark, data_dir):
    scale = read_records(data_dir, "grade_scale")
    scores = [
        s[score] for score in SCORES for s in read_scored_students(data_dir, score)
    ]
    report = predictions.grade_decision_tree(spark, data_dir).collect()
    assert sum(row.n_results or 0 for row in report) == sum(
        any(g["lo"] <= x < g["hi"] for g in scale) for x in scores
    )
    assert sorted(
        row.description for row in report if row.part == "attribute"
    ) == sorted(ATTRIBUTES)
    assert sum(row.importance or 0 for row in report) == pytest.approx(
        1 if scores else 0
    )
