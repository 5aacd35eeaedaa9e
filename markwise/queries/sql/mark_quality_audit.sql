-- uses: current_marks
SELECT examid, EXISTS (SELECT 1 FROM exams e WHERE e.examid = l.examid) AS exam_listed, n_rows, n_unusable,
       n_rows - n_unusable - count(studentid) AS n_replaced, count(studentid) AS n_current,
       count(*) FILTER (unknown_student) AS n_unknown_student,
       count(*) FILTER (unknown_problem) AS n_unknown_problem,
       count(*) FILTER (studentscore < 0) AS n_negative, count(*) FILTER (too_high) AS n_too_high
FROM (
    SELECT examid, count(*) AS n_rows,
           count(*) FILTER (examid IS NULL OR studentid IS NULL OR problemnumber IS NULL OR studentscore IS NULL)
               AS n_unusable
    FROM scores GROUP BY examid) l
LEFT JOIN (
    SELECT examid, studentid, studentscore, studentid NOT IN (SELECT studentid FROM students) AS unknown_student,
           count(problemid) = 0 AS unknown_problem, bool_or(studentscore > problemscore) AS too_high
    FROM current_marks LEFT JOIN problems USING (examid, problemnumber)
    GROUP BY examid, studentid, problemnumber, studentscore) USING (examid)
GROUP BY l.examid, n_rows, n_unusable
