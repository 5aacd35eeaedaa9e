-- uses: student_problem_rates
SELECT examid, problemid, n_students, sign(r) * floor((abs(r) + 1e-9) * 1e4 + 0.5) / 1e4 AS correlation
FROM (
    SELECT examid, problemid, count(*) AS n_students,
           CASE WHEN var_pop(x) >= 1e-9 AND var_pop(y) >= 1e-9 THEN corr(x, y) END AS r
    FROM (
        SELECT examid, problemid, studentscore AS x,
               sum(studentscore) OVER (PARTITION BY examid, studentid) - studentscore AS y
        FROM student_problem_rates)
    GROUP BY ALL)
