"""A small school year with far more defects than real data has. Everything in it is made up for the tests."""

import random
from datetime import date, timedelta
from pathlib import Path

from tests.support import school_year_datetime, write_tables

STUDENT_IDS = [f"{n:03}" for n in range(40)] + ["7", "007 ", "", "学生", "😀", "a:b"]
EXAM_IDS = [f"{n:02}" for n in range(14)] + ["1", ""]
POINT_IDS = [f"P{n}" for n in range(36)]
TOPIC_NAMES = ["algebra", "geometry", "algebra", None, "Statistics"]
TYPE_IDS = [f"Y{n}" for n in range(30)]
NAMES = ["Ada", "Lee, Kim", 'Bo "B" Wu', " 棠朔 ", None]

# Synthetic CSV cells, deliberately malformed or irregular.
EDGE_CASE_CELLS = [
    "",
    "  ",
    " 4 ",
    "-1",
    "0.1",
    "0.2",
    "2.",
    ".5",
    "1e1",
    "+3",
    "５",
    '"3,5"',
    "absent",
    "3\t",
    '"2"',
]


class _DatasetBuilder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.lengths = {exam: self.pick([1, 6, 8, 8, 10]) for exam in EXAM_IDS} | {
            "00": 55,
            "01": 30,
        }

    def or_null(self, value, null_rate: float = 0.06):
        return None if self.random.random() < null_rate else value

    def with_repeats(self, rows: list, duplicate_rate: float = 0.1) -> list:
        return rows + self.random.sample(rows, int(len(rows) * duplicate_rate))

    def exams(self) -> list[tuple]:
        return [
            (
                exam,
                self.or_null(self.pick(["A", "A", "A", "A", "B"])),
                self.or_null(self.pick([20.0, 25.0, 30.0, 150.0, 150.0, 0.0])),
                self.or_null(date(2024, 11, 1) + timedelta(days=30 * (index // 2))),
            )
            for index, exam in enumerate(EXAM_IDS)
            if exam != "1"
        ] + [("unsat", "A", 100.0, date(2025, 6, 1))]

    def students(self) -> list[tuple]:
        enrolled_ids = [
            student for student in STUDENT_IDS if student not in ("7", "039")
        ] + ["never-sat"]
        return self.with_repeats(
            [
                (
                    s,
                    self.or_null(self.pick(["S1", "S1", "unknown"])),
                    self.or_null(self.pick("CD")),
                )
                for s in enrolled_ids
            ]
        )

    def problems(self) -> list[tuple]:
        problem_keys = [
            (exam, n)
            for exam, length in self.lengths.items()
            for n in range(1, length + 1)
        ]
        return [
            (
                f"Q{i}",
                self.or_null(exam, 0.02),
                self.or_null(n, 0.03),
                self.or_null(self.pick([3, 3, 3, 4, 5, 0, -3])),
            )
            for i, (exam, n) in enumerate(
                self.with_repeats(problem_keys + [("unsat", 1), ("unsat", 2)])
            )
        ]

    def links(self, problems: list[tuple], tags: list[str]) -> list[tuple]:
        rows = [("missing", tags[0]), (None, tags[0])]
        for problem, exam, _, _ in problems:
            candidate_tags = tags if exam in ("00", "01") else tags[:5] + tags[-2:]
            rows += [
                (problem, self.or_null(self.pick(candidate_tags)))
                for _ in range(self.pick([0, 1, 1, 2, 3, 7]))
            ]
        return rows

    def syllabus_points(self) -> list[tuple]:
        rows = []
        for syllabus in "AB":
            topics = [f"T{n}" for n in range(len(TOPIC_NAMES))]
            rows += [
                (syllabus, topic, name, None, None, None, None)
                for topic, name in zip(topics, TOPIC_NAMES)
            ]
            chain = {f"N{n}": f"N{n - 1}" if n else "T0" for n in range(11)}
            parent_by_node = chain | {
                "C0": "C1",
                "C1": "C2",
                "C2": "C0",
                "SELF": "SELF",
                "LOST": "nowhere",
            }
            rows += [
                (syllabus, node, node, parent, "T0", None, None)
                for node, parent in parent_by_node.items()
            ]
            rows += [
                (
                    syllabus,
                    point,
                    self.or_null(point.lower()),
                    self.or_null(
                        self.pick([*parent_by_node, *topics, "P0", "P1", "nowhere"])
                    ),
                    self.or_null(self.pick([*topics, "T0", "T2", "nowhere"])),
                    self.or_null(self.pick([0.0, 2.5, 4.0, 8.0, -2.0])),
                    self.or_null(self.pick([1, 2, 3, 4, 5, 12])),
                )
                for point in POINT_IDS
            ]
        return rows

    def syllabus_topics(self) -> list[tuple]:
        shares = [
            ("algebra", 0.3),
            ("algebra", 0.1),
            ("geometry", 0.2),
            ("statistics", 0.2),
            (None, 0.1),
        ]
        return [("A", *share) for share in [*shares, ("logic", None)]] + [
            ("B", "geometry", None),
            (None, "x", 1.0),
        ]

    def question_types(self) -> list[tuple]:
        return [
            (
                t,
                self.or_null(t.lower()),
                None,
                "T0",
                self.or_null(self.pick([1, 2, 3, 4])),
            )
            for t in TYPE_IDS
        ]

    def score_bands(self) -> list[tuple]:
        regular = [
            (anchor, anchor - 3, anchor + 3) for anchor in range(-2, 120) if anchor % 11
        ]
        edge_cases = [
            (11, 15, 7),
            (22, None, 30),
            (None, 0, 200),
            (None, None, None),
            (12, 13, 20),
            (12, 40, 60),
        ]
        return self.with_repeats(
            regular + edge_cases + [(14, -(2**31), 2**31 - 1), (5000, 4000, 6000)]
        )

    def scores(self) -> list[tuple]:
        rows = []
        for fileid, exam in enumerate(EXAM_IDS + self.random.sample(EXAM_IDS, 8)):
            uploaded_at, lines = (
                school_year_datetime(
                    self.pick([10, 10, 1, 3, 4]), 1, self.pick([0, 20])
                ),
                [],
            )
            for student in self.with_repeats(
                self.random.sample(STUDENT_IDS, 36 if fileid < len(EXAM_IDS) else 8)
            ):
                problem_numbers = [
                    n
                    for n in range(1, self.lengths[exam] + 2)
                    if self.random.random() > 0.1
                ]
                marks = {
                    n: float(self.pick([0, 1, 2, 3, 3, 3] * 8 + [0.5, -1, 40]))
                    for n in problem_numbers
                }
                total = self.or_null(
                    self.pick([sum(marks.values())] * 20 + [-0.5, 5000.0])
                )
                reported_fields = (
                    self.pick(NAMES),
                    total,
                    self.or_null(self.pick(range(1, 9))),
                )
                for n, mark in marks.items():
                    exam_id, student_id, n, mark = (
                        self.or_null(value, 0.01) for value in (exam, student, n, mark)
                    )
                    lines.append((exam_id, student_id, *reported_fields, n, mark))
            rows += [
                (*line, 10 - fileid, lineno, uploaded_at)
                for lineno, line in enumerate(lines, 1)
            ]
        return self.with_repeats(rows) + [rows[1]] * 2500

    def _cell(self) -> str:
        return (
            self.pick(EDGE_CASE_CELLS)
            if self.random.random() < 0.08
            else self.pick("01233")
        )

    def _name(self) -> str:
        name = self.pick(NAMES) or ""
        return '"' + name.replace('"', '""') + '"' if set(name) & set(',"') else name

    def _sheet(self, exam: str) -> list[str]:
        n_problems = self.lengths[exam]
        headers = [str(n) for n in range(1, n_problems + 1)] + self.pick(
            [[]] * 12 + [["01"], ["9b"], [" 99"], ["1" * 10]]
        )
        student_lines = [
            ",".join(
                [
                    exam,
                    student,
                    "1",
                    self._name(),
                    *(self._cell() for _ in range(n_problems + extra_cells)),
                ]
            )
            for student in self.with_repeats(self.random.sample(STUDENT_IDS, 25))
            for extra_cells in [self.pick([0] * 12 + [1, -1, -n_problems])]
        ]
        subheader = self.pick([[",,,out of"]] * 3 + [[], [""]])
        return [
            ",".join(['exam,"id, long",seat,name', *headers]),
            *subheader,
            *student_lines,
            "",
            ",,,",
            " ",
            exam,
        ]

    def _long_file(self, exam: str) -> list[str]:
        ranks = ["3.0", "3", " 2.00 ", "3.5", "2147483648", "-2147483648", ""]
        lines = [
            ",".join(
                [
                    exam,
                    student,
                    self._name(),
                    self._cell(),
                    self.pick(ranks),
                    f"{n}.0",
                    self._cell(),
                ]
            )
            for student in self.with_repeats(self.random.sample(STUDENT_IDS, 12))
            for n in range(1, 5)
        ]
        return [
            "examid,studentid,name,total,rank,number,mark",
            *lines,
            "",
            exam,
            f"{exam},001,x,1,1,1,1,surplus",
        ]

    def upload_files(self) -> list[tuple]:
        rows = [
            (-1, "wide", None),
            (-2, "wide", ""),
            (-3, "long", None),
            (-4, None, "a,b"),
            (-5, "wide", "a,b,c,d"),
        ]
        for fileid in range(36):
            layout, exam = self.pick(["wide", "wide", "long"]), self.pick(EXAM_IDS)
            lines = self._sheet(exam) if layout == "wide" else self._long_file(exam)
            newline = self.pick(["\n", "\r\n"])
            rows.append(
                (
                    fileid,
                    layout,
                    self.pick(["", "\ufeff"])
                    + newline.join(lines)
                    + self.pick(["", newline]),
                )
            )
        return [
            (
                n,
                layout,
                "marks.csv",
                school_year_datetime(self.pick([10, 1, 3]), 1),
                text,
            )
            for n, layout, text in rows
        ]


def write(folder: Path, seed: int = 5) -> str:
    """Write all input tables to the folder."""
    builder = _DatasetBuilder(seed)
    problems = builder.problems()
    return write_tables(
        folder,
        problems=problems,
        exams=builder.exams(),
        students=builder.students(),
        problem_points=builder.links(problems, [*POINT_IDS, "N3", "retired"]),
        problem_types=builder.links(problems, [*TYPE_IDS, "retired"]),
        syllabus_points=builder.syllabus_points(),
        syllabus_topics=builder.syllabus_topics(),
        question_types=builder.question_types(),
        score_bands=builder.score_bands(),
        scores=builder.scores(),
        upload_files=builder.upload_files(),
        entrance_results=[
            (s, builder.or_null(float(builder.pick(range(40, 150)))))
            for s in STUDENT_IDS[5:]
        ],
    )
