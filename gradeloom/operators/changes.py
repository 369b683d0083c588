"""Upsert submission batches and apply a change data capture (CDC) feed of corrections to the exam table.

Corrections are ordered by ``changed_at`` and then ``correction_id``, so late or duplicate delivery
does not affect the result. Only the change kinds ``upsert`` and ``delete`` are approved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from gradeloom.functions.scores import subject_of
from gradeloom.operators.cleaning import check_results, clean_labels
from gradeloom.operators.grading import grade_by_scale
from gradeloom.operators.joins import join_aggregate, filter_by_roster
from gradeloom.sources.schemas import ATTRIBUTES, SCORES
from gradeloom.sources.scratch import materialize
from gradeloom.sources.versioned import KeyedTable

KEY = "student_id"


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Normalize labels, drop exact duplicates, and add each row's rejection ``reasons``.

    Conflicting rows for the same student are all rejected. Missing scores are allowed.
    """
    deduplicated = materialize(
        clean_labels(submissions, ATTRIBUTES, keep_case=["student_group"]).distinct()
    )
    return check_results(deduplicated, KEY, SCORES, allow_missing_scores=True)


def upsert_records(
    existing: DataFrame, incoming: DataFrame, key: str = KEY
) -> DataFrame:
    """Upsert whole records, setting ``outcome`` to ``inserted``, ``updated`` or ``unchanged``.

    ``key`` must be unique and non-null on both sides. Unlike a full outer join, this lets Spark broadcast
    a small batch and avoid shuffling the existing table. Inserts are detected from the keys alone.
    """
    record = struct(*existing.columns)
    new_record = col("_new")
    outcome = when(new_record != record, "updated").otherwise("unchanged")
    updated_or_unchanged = (
        existing.join(incoming.select(key, record.alias("_new")), key, "left")
        .select(coalesce(new_record, record).alias("_record"), outcome.alias("outcome"))
        .select("_record.*", "outcome")
    )
    matched_keys = existing.select(key).join(incoming, key, "left_semi")
    inserted = incoming.join(matched_keys, key, "left_anti").select(
        *existing.columns, lit("inserted").alias("outcome")
    )
    return updated_or_unchanged.unionByName(inserted)


def merge_records(students: DataFrame, incoming: DataFrame, path: str) -> DataFrame:
    """Upsert a batch into the table at ``path``, and return all its records with this batch's ``outcome``.

    The first batch initializes the table from ``students``; later batches write only inserts and updates.
    """
    table = KeyedTable(
        students.sparkSession, path, f"{students.schema.toDDL()}, outcome string", [KEY]
    )
    if not table.exists():
        return table.replace(upsert_records(students, incoming))
    merged = upsert_records(
        table.look_up(incoming.select(KEY)).drop("outcome"), incoming
    )
    changed = table.upsert(merged.filter(col("outcome") != "unchanged")).select(
        KEY, "outcome"
    )
    return join_aggregate(table.read().drop("outcome"), changed, [KEY]).fillna(
        "unchanged", ["outcome"]
    )


def filter_approved(corrections: DataFrame) -> DataFrame:
    """Keep ``upsert`` and ``delete`` corrections, flagging deletes as ``withdrawn``."""
    kind = col("change_kind")
    return corrections.filter(kind.isin("upsert", "delete")).withColumn(
        "withdrawn", kind == "delete"
    )


def _change_order() -> Column:
    return struct("changed_at", "correction_id")


def get_latest_changes(corrections: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each student's latest approved change: ``fields``, ``withdrawn``, ``changed_at`` and ``correction_id``."""
    latest = max_by(
        struct(*fields, "withdrawn", "changed_at", "correction_id"), _change_order()
    )
    return (
        filter_approved(corrections)
        .groupBy(KEY)
        .agg(latest.alias("_last"))
        .select(KEY, "_last.*")
    )


def filter_newer_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep rows of :func:`get_latest_changes` that are newer than the student's last applied change, if any."""
    last_applied = applied.filter(col("correction_id").isNotNull()).select(
        KEY, _change_order().alias("_applied")
    )
    is_newer = col("_applied").isNull() | (_change_order() > col("_applied"))
    return changes.join(last_applied, KEY, "left").filter(is_newer).drop("_applied")


def apply_corrections(
    students: DataFrame, corrections: DataFrame, path: str
) -> DataFrame:
    """Apply a batch of corrections to the table at ``path``, and return its active students.

    The first batch initializes the table from ``students``; later batches write only changed records.
    Withdrawn students are kept as tombstones so that a late-arriving older change cannot restore them.
    ``last_correction_id`` identifies the latest correction applied to a record.
    """
    latest_changes = get_latest_changes(
        corrections, [name for name in students.columns if name != KEY]
    )
    table = KeyedTable(
        students.sparkSession, path, latest_changes.schema.toNullable(), [KEY]
    )
    if table.exists():
        table.upsert(
            filter_newer_changes(latest_changes, table.look_up(corrections.select(KEY)))
        )
    else:
        unchanged = filter_by_roster(
            students, filter_approved(corrections), [KEY], present=False
        )
        table.replace(
            unchanged.withColumn("withdrawn", lit(False)).unionByName(
                latest_changes, allowMissingColumns=True
            )
        )
    active = table.read().filter(~col("withdrawn"))
    return active.select(
        *students.columns, col("correction_id").alias("last_correction_id")
    )


def grade_transitions(
    students: DataFrame, corrections: DataFrame, scale: DataFrame, scores: Sequence[str]
) -> DataFrame:
    """Count changed scores by subject, ``old_grade`` and ``new_grade``, and compute their ``mean_change``.

    Each existing record is compared with its latest correction. New and withdrawn students are excluded.
    """
    corrected = get_latest_changes(corrections, scores).filter(~col("withdrawn"))
    score_pairs = [
        struct(
            lit(subject_of(name)).alias("subject"),
            col(name).alias("old"),
            col("now")[name].alias("new"),
        )
        for name in scores
    ]
    changed = (
        students.join(corrected.select(KEY, struct(*scores).alias("now")), KEY)
        .select(inline(array(*score_pairs)))
        .filter(~col("old").eqNullSafe(col("new")))
    )
    for version in ("old", "new"):
        changed = grade_by_scale(changed, scale, version).withColumnRenamed(
            "grade", f"{version}_grade"
        )
    return changed.groupBy("subject", "old_grade", "new_grade").agg(
        count("*").alias("n_students"),
        avg(col("new").cast("long") - col("old")).alias("mean_change"),
    )
