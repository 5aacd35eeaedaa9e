"""Declared schemas of the input tables. IDs are strings to preserve leading zeros."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SCORE_FIELDS = {
    "examid": TEXT,
    "studentid": TEXT,
    "studentname": TEXT,
    "totalscore": DOUBLE,
    "classrank": INT,
    "problemnumber": INT,
    "studentscore": DOUBLE,
}

# Schema of a long-format score file, in file column order.
SCORE_FILE_SCHEMA = _build_schema(**_SCORE_FIELDS)

TABLE_SCHEMAS = {
    "scores": _build_schema(
        **_SCORE_FIELDS, fileid=LONG, lineno=INT, uploadedat=TimestampType()
    ),
    "upload_files": _build_schema(
        fileid=LONG,
        layout=TEXT,
        originalname=TEXT,
        uploadedat=TimestampType(),
        csvtext=TEXT,
    ),
    "score_bands": _build_schema(totalscore=INT, interval_min=INT, interval_max=INT),
    "exams": _build_schema(
        examid=TEXT, syllabusid=TEXT, examtotalscore=DOUBLE, examdate=DateType()
    ),
    "students": _build_schema(studentid=TEXT, schoolid=TEXT, classesid=TEXT),
    "problems": _build_schema(
        problemid=TEXT, examid=TEXT, problemnumber=INT, problemscore=DOUBLE
    ),
    "problem_points": _build_schema(problemid=TEXT, pointid=TEXT),
    "problem_types": _build_schema(problemid=TEXT, questiontypeid=TEXT),
    "syllabus_points": _build_schema(
        syllabusid=TEXT,
        pointid=TEXT,
        pointname=TEXT,
        parentid=TEXT,
        topid=TEXT,
        classhour=DOUBLE,
        frequency=INT,
    ),
    "syllabus_topics": _build_schema(
        syllabusid=TEXT, toppointname=TEXT, syllabusrate=DOUBLE
    ),
    "question_types": _build_schema(
        questiontypeid=TEXT,
        questiontypename=TEXT,
        parentid=TEXT,
        topid=TEXT,
        frequency=INT,
    ),
    "entrance_results": _build_schema(studentid=TEXT, entrancescore=DOUBLE),
}
