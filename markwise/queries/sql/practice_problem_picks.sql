-- uses: point_study_plan
SELECT p.examid, p.studentid, p.pointid,
       CAST(row_number() OVER (
           PARTITION BY p.examid, p.studentid
           ORDER BY w.proportion DESC, source.examdate DESC, w.problemid) AS INTEGER) AS pick,
       w.problemid, w.examid AS source_examid, w.proportion
FROM point_study_plan p
JOIN exams own ON own.examid = p.examid
JOIN point_weights w ON w.pointid = p.pointid
JOIN exams source
    ON source.examid = w.examid AND source.syllabusid = own.syllabusid AND source.examdate < own.examdate
ANTI JOIN class_roster r ON r.examid = w.examid AND r.studentid = p.studentid
WHERE p.position = 1
QUALIFY pick <= 3
