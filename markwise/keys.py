"""Key columns that identify entities throughout the library."""

EXAM = ("examid",)
CLASS = ("schoolid", "classesid")
EXAM_SCHOOL = ("examid", "schoolid")

# A cohort is one class taking one exam; a sitting is one student taking one exam.
COHORT = (*EXAM, *CLASS)
SITTING = ("examid", "studentid")
MARK = (*SITTING, "problemnumber")

# Node ids are only unique within a syllabus, so the key includes the syllabus id.
NODE = ("syllabusid", "pointid")

# Ordering columns for records with the same key; the record that sorts highest is the latest.
VERSION = ("uploadedat", "fileid", "lineno")
