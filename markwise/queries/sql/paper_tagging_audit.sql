SELECT examid, examtotalscore, count(problemid) AS n_problems,
       count(DISTINCT problemnumber) FILTER (uses > 1) AS n_repeated_numbers,
       coalesce(sum(problemscore), 0) AS problem_marks,
       coalesce(sum(problemscore) FILTER (unlisted_points IS NULL), 0) AS marks_without_point,
       coalesce(sum(problemscore * unlisted_points), 0) AS marks_on_unlisted_points,
       coalesce(sum(problemscore) FILTER (unlisted_types IS NULL), 0) AS marks_without_type,
       coalesce(sum(problemscore * unlisted_types), 0) AS marks_on_unlisted_types
FROM exams
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY examid, problemnumber) AS uses FROM problems) USING (examid)
LEFT JOIN (
    SELECT problemid, avg(CAST(s.pointid IS NULL AS INTEGER)) AS unlisted_points
    FROM problem_points l JOIN problems USING (problemid) JOIN exams e USING (examid)
    LEFT JOIN syllabus_points s ON s.syllabusid = e.syllabusid AND s.pointid = l.pointid
    WHERE l.pointid IS NOT NULL GROUP BY ALL) USING (problemid)
LEFT JOIN (
    SELECT problemid, avg(CAST(t.questiontypeid IS NULL AS INTEGER)) AS unlisted_types
    FROM problem_types l LEFT JOIN question_types t ON t.questiontypeid = l.questiontypeid
    WHERE l.questiontypeid IS NOT NULL GROUP BY ALL) USING (problemid)
GROUP BY examid, examtotalscore
