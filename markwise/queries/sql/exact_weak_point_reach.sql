-- uses: point_gaps
SELECT syllabusid, pointid, coalesce(month, 'all') AS period, count(*) AS n_advice,
       count(DISTINCT studentid) AS n_students
FROM (
    SELECT *, coalesce(strftime(examdate, '%Y-%m'), 'undated') AS month
    FROM point_gaps JOIN exams USING (examid))
GROUP BY syllabusid, pointid, ROLLUP (month)
