"""Small edge-case tables that satisfy only the data contracts of the real tables.

All data is synthetic, including the deliberately malformed CSV lines. The keys are skewed: one
school, student, file and duplicated record each account for about a third of their table. Ties are
frequent, and values include the boundaries of their types.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from gradeloom.sources.schemas import SCORES, STUDENT_SCHEMA
from tests.support import Record, at

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
HOT_SCHOOL, HOT_STUDENT = 7, 5_000_000_001
STUDENT_IDS = [-(2**63), -1, 0, 2**63 - 1, *range(HOT_STUDENT, HOT_STUDENT + 896)]
SCHOOL_IDS = [-(2**63), 2**63 - 1, *range(24)]

LABELS = {
    "gender": ["female"] * 8 + ["male"] * 8 + ["nonbinary", "FEMALE", "", None],
    "student_group": [f"group {letter}" for letter in "AABBCCDE"] * 2
    + ["group\u00a0A ", "", None],
    "parent_education": ["high school", "bachelor", "master", "college, no degree"] * 4
    + [
        "doctorate",
        "high school\n",
        'other, "said" \\',
        "LYCÉE",
        "lyce\u0301e",
        " \t",
        "高校",
        "",
        None,
    ],
    "lunch": ["standard"] * 9 + ["free/reduced"] * 7 + ["standard ", "", None],
    "test_prep": ["none"] * 9
    + ["completed"] * 7
    + ["\u2003None", "a/b=c%20", "007", "", None],
}

HEADERS = [
    ",".join(STUDENT_SCHEMA.names),
    ",".join(name.replace("_", " ").title() for name in STUDENT_SCHEMA.names),
    ",".join(f'"{name.replace("_", " ")}"' for name in STUDENT_SCHEMA.names),
    ",".join(" " + name.replace("_", "-").upper() for name in STUDENT_SCHEMA.names),
]
BAD_HEADERS = [
    ";".join(STUDENT_SCHEMA.names),
    ",".join(reversed(STUDENT_SCHEMA.names)),
    HEADERS[0] + ",",
    "",
]
EDGE_CASE_NUMBERS = [
    "abc",
    "72.5",
    "+5",
    " 5",
    "5 ",
    "-",
    "-0",
    "007",
    "1e2",
    "٣",
    "2147483648",
    "9" * 30,
    '"5"',
    '""',
    '"',
]
EDGE_CASE_TEXTS = [
    'a"b',
    '"a"b',
    '"a""b"',
    '""""',
    '"open',
    ' "a"',
    '"' + 'long, ""text"" ' * 2000 + '"',
    "\\",
]


def generate_tables(seed: int = 1) -> dict[str, list[Record]]:
    rng = random.Random(seed)
    students = [_record(rng, student_id) for student_id in STUDENT_IDS]
    # One school with identical scores for every student, and one with only null scores.
    for student in students[-12:]:
        student.update(school_id=100, **dict.fromkeys(SCORES, 73))
    for student in students[-15:-12]:
        student.update(school_id=101, **dict.fromkeys(SCORES))
    return {
        "students": students,
        "schools": _schools(rng),
        "grade_scale": _make_grade_scale(),
        "rosters": _with_duplicates(rng, [_random_enrolment(rng) for _ in range(300)]),
        "submissions": _with_duplicates(
            rng, [_random_submission(rng, students) for _ in range(300)]
        ),
        "result_lines": [
            line for file_id in range(-1, 60) for line in _random_upload(rng, file_id)
        ],
        "corrections": _with_duplicates(
            rng, [_random_correction(rng, i, students) for i in range(400)]
        ),
        "sittings": _with_duplicates(
            rng, [_random_sitting(rng, i) for i in range(-3, 1500)]
        ),
    }


def _score(rng: random.Random, level: float = 65) -> int | None:
    if rng.random() < 0.2:
        return rng.choice(
            [None] * 8
            + [0, 0, 59, 60, 60, 90, 100, 100, 100, -1, 101, INT_MIN, INT_MAX]
        )
    return min(100, 4 * round(rng.gauss(level, 10) / 4))


def _random_school_id(rng: random.Random) -> int | None:
    return HOT_SCHOOL if rng.random() < 1 / 3 else rng.choice([None, *SCHOOL_IDS])


def _random_student_id(rng: random.Random, pool_size: int = 60) -> int:
    return (
        HOT_STUDENT
        if rng.random() < 1 / 3
        else rng.choice([*STUDENT_IDS[:pool_size], 41, 42, 43])
    )


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp, usually on a coarse grid to produce ties and gaps of exactly an hour or thirty days."""
    start = datetime(1969, 12, 29, tzinfo=timezone.utc) if rng.random() < 0.05 else at()
    offset = timedelta(
        days=rng.choice([0, 1, 2, 28, 29, 30, 31, 60, 120, 121, 200]),
        minutes=30 * rng.randrange(-3, 6),
    )
    return start + offset + timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))


def _record(rng: random.Random, student_id: int | None) -> dict:
    labels = {name: rng.choice(choices) for name, choices in LABELS.items()}
    level = (
        rng.gauss(70, 8)
        - 12 * (labels["lunch"] == "free/reduced")
        + 6 * (labels["test_prep"] == "completed")
    )
    return {
        "student_id": student_id,
        "school_id": _random_school_id(rng),
        **labels,
        **{s: _score(rng, level) for s in SCORES},
    }


def _with_duplicates(rng: random.Random, records: list[Record]) -> list[Record]:
    duplicated = (
        records
        + rng.choices(records, k=len(records) // 10)
        + [records[20]] * (len(records) // 2)
    )
    rng.shuffle(duplicated)
    return duplicated


def _schools(rng: random.Random) -> list[Record]:
    names = ["North", "North", "École", "", None]
    districts = [1, 1, 1, 2, 3, 0, None]
    return [
        {
            "school_id": school_id,
            "school_name": rng.choice(names),
            "district_id": rng.choice(districts),
        }
        for school_id in [*SCHOOL_IDS[:-2], 101, 102]
    ] + [{"school_id": 100, "school_name": "Level", "district_id": 9}]


def _make_grade_scale() -> list[Record]:
    ranges = [
        ("F", 0, 55),
        ("D", 60, 70),
        ("b", 80, 95),
        ("C", 65, 85),
        ("B", 80, 90),
        ("A", 90, INT_MAX),
    ]
    ranges += [("", 20, 40), ("backwards", 70, 10), ("below", INT_MIN, -1)]
    return [dict(zip(("grade", "lo", "hi"), row)) for row in ranges]


def _random_enrolment(rng: random.Random) -> Record:
    def random_date() -> date | None:
        return None if rng.random() < 0.1 else _random_timestamp(rng).date()

    joined_on = random_date()
    left_on = (
        joined_on + timedelta(days=rng.choice([-1, 0, 1]))
        if joined_on and rng.random() < 0.95
        else random_date()
    )
    roster_name = rng.choice(
        ["tutoring"] * 3 + ["summer school"] * 2 + ["sports", "Tutoring", "tutoring "]
    )
    student_id = None if rng.random() < 0.05 else _random_student_id(rng)
    return {
        "student_id": student_id,
        "roster_name": roster_name,
        "joined_on": joined_on,
        "left_on": left_on,
    }


def _random_submission(rng: random.Random, students: list[Record]) -> Record:
    if rng.random() < 0.2:
        return rng.choice(students)
    return _record(
        rng,
        rng.choice([None, HOT_STUDENT, rng.choice(STUDENT_IDS), rng.randrange(1, 300)]),
    )


def _random_correction(
    rng: random.Random, correction_id: int, students: list[Record]
) -> Record:
    student_id = _random_student_id(rng)
    existing = next(
        (student for student in students if student["student_id"] == student_id), None
    )
    record = rng.choice([existing or {}, _record(rng, student_id), {}])
    kind = rng.choice(["upsert"] * 6 + ["delete", "delete", "draft", "Upsert"])
    return dict(
        record,
        student_id=student_id,
        correction_id=correction_id,
        change_kind=kind,
        changed_at=_random_timestamp(rng),
    )


def _random_sitting(rng: random.Random, sitting_id: int) -> Record:
    taken_at = _random_timestamp(rng)
    delay = timedelta(
        hours=rng.choice([-1, 0, 2, 24, 24, 500 * rng.random()]),
        microseconds=rng.choice([0, 1]),
    )
    return {
        "sitting_id": sitting_id,
        "student_id": None if rng.random() < 0.05 else _random_student_id(rng),
        "school_id": _random_school_id(rng),
        "subject": rng.choice(
            ["math"] * 6 + ["reading", "reading", "writing", "Math", ""]
        ),
        "paper_code": rng.choice([None, "", *(f"P-{paper}" for paper in range(6))]),
        "score": _score(rng, level=55),
        "taken_at": taken_at,
        "reported_at": taken_at + delay,
        "remark": rng.choice([None, None, "", "rescanned"]),
    }


def _quote_csv_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def _random_upload(rng: random.Random, file_id: int) -> list[Record]:
    def random_csv_line() -> str:
        values = _record(rng, rng.choice([None, 1, *[rng.randrange(900)] * 6])).values()
        fields = ["" if value is None else str(value) for value in values]
        fields = [
            _quote_csv_field(field) if "," in field or rng.random() < 0.2 else field
            for field in fields
        ]
        if rng.random() < (0.3 if file_id % 2 else 0):
            fields[rng.choice([0, 1, 7, 8, 9])] = rng.choice(EDGE_CASE_NUMBERS)
        elif rng.random() < (0.2 if file_id % 2 else 0):
            fields[rng.randrange(2, 6)] = rng.choice(EDGE_CASE_TEXTS)
        line = ",".join(fields)
        return (
            rng.choice(["", " ", line[:25], line + ",", HEADERS[0]])
            if rng.random() < 0.06
            else line
        )

    header = rng.choice(HEADERS if file_id % 5 else BAD_HEADERS)
    texts = [
        header,
        *(random_csv_line() for _ in range(250 if file_id == 1 else rng.randrange(12))),
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, start=1)
    ]
    return lines[1:] if file_id in (3, 4) else lines
