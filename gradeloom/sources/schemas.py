"""Explicit schemas for the exam tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ATTRIBUTES = ("gender", "student_group", "parent_education", "lunch", "test_prep")
SCORES = ("math_score", "reading_score", "writing_score")

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE = DateType()
_INSTANT = TimestampType()
_RECORD_FIELDS = {
    "student_id": _ID,
    "school_id": _ID,
    **dict.fromkeys(ATTRIBUTES, _TEXT),
    **dict.fromkeys(SCORES, _INT),
}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STUDENT_SCHEMA = _build_schema(**_RECORD_FIELDS)

TABLE_SCHEMAS = {
    "students": STUDENT_SCHEMA,
    "submissions": STUDENT_SCHEMA,
    "schools": _build_schema(school_id=_ID, school_name=_TEXT, district_id=_ID),
    "grade_scale": _build_schema(grade=_TEXT, lo=_INT, hi=_INT),
    "rosters": _build_schema(
        student_id=_ID, roster_name=_TEXT, joined_on=_DATE, left_on=_DATE
    ),
    "result_lines": _build_schema(file_id=_ID, line_no=_INT, line_text=_TEXT),
    "corrections": _build_schema(
        correction_id=_ID,
        change_kind=_TEXT,
        changed_at=_INSTANT,
        **_RECORD_FIELDS,
        reason=_TEXT,
    ),
    "sittings": _build_schema(
        sitting_id=_ID,
        student_id=_ID,
        school_id=_ID,
        subject=_TEXT,
        paper_code=_TEXT,
        score=_INT,
        taken_at=_INSTANT,
        reported_at=_INSTANT,
        remark=_TEXT,
    ),
}
