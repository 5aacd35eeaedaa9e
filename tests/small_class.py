"""Synthetic dataset of six students and one 150-mark exam, small enough to verify by hand."""

from datetime import date
from pathlib import Path

from tests.support import school_year_datetime, write_tables

SHEET = """exam,student,number,name,1,2,3,4
,,,full marks,30,30,40,50
007,s1,001,学生一,30,30,40,20
007,s2,002,学生二,30,20,20,50
007,s3,003,学生三,24,18,36,40
007,s4,004,学生四,15,,10,35
007,s5,005,学生五,20,10.5,20,25
007,s6,006,学生六,,,,
"""

MARKS = {
    "s1": (30, 30, 40, 20),
    "s2": (30, 20, 20, 50),
    "s3": (24, 18, 36, 40),
    "s4": (15, None, 10, 35),
    "s5": (20, 10.5, 20, 25),
}
EXAMS = ("007", "008")
OCTOBER = school_year_datetime(10, 1)


def make_score_rows(
    exam: str = "007", marks: dict = MARKS, fileid: int = 1, uploaded_at=OCTOBER
) -> list[tuple]:
    """Build the `scores` rows for one file, with correct totals and ranks."""
    totals = {student: sum(mark or 0 for mark in row) for student, row in marks.items()}
    lines = [
        (
            exam,
            student,
            student,
            totals[student],
            sum(t >= totals[student] for t in totals.values()),
            number,
            mark,
        )
        for student, row in marks.items()
        for number, mark in enumerate(row, 1)
        if mark is not None
    ]
    return [
        (*line, fileid, lineno, uploaded_at) for lineno, line in enumerate(lines, 1)
    ]


def write(folder: Path, **overrides: list[tuple]) -> str:
    """Write the input tables for the class. The master data also includes a second, identical exam."""

    def make_link_rows(*tags_by_problem: str) -> list[tuple]:
        return [
            (f"{e}-{n}", tag)
            for e in EXAMS
            for n, tags in enumerate(tags_by_problem, 1)
            for tag in tags
        ]

    points = [
        ("A", "T1", 4.0, 4),
        ("B", "T1", 2.0, 2),
        ("C", "T2", 6.0, 3),
        ("D", "T2", 8.0, 1),
    ]
    tables = {
        "scores": make_score_rows(),
        "upload_files": [(1, "wide", "class.csv", OCTOBER, SHEET)],
        "exams": [(exam, "SY", 150.0, date(2024, 9, 30)) for exam in EXAMS],
        "students": [(f"s{n}", "school", "class") for n in range(1, 7)],
        "problems": [
            (f"{e}-{n}", e, n, marks)
            for e in EXAMS
            for n, marks in enumerate((30, 30, 40, 50), 1)
        ],
        "problem_points": make_link_rows("A", "AB", "C", "D"),
        "problem_types": make_link_rows("X", "X", "Y", "YZ"),
        "syllabus_points": [
            ("SY", p, p, topic, topic, hours, code) for p, topic, hours, code in points
        ]
        + [
            ("SY", topic, topic, None, None, None, None) for topic in ("T1", "T2", "T3")
        ],
        "syllabus_topics": [("SY", "T1", 0.5), ("SY", "T2", 0.3), ("SY", "T3", 0.2)],
        "question_types": [
            (t, t, None, "T1", code) for t, code in (("X", 2), ("Y", 3), ("Z", 4))
        ],
        "score_bands": [(anchor, anchor - 5, anchor + 5) for anchor in range(151)],
    }
    return write_tables(folder, **tables | overrides)
