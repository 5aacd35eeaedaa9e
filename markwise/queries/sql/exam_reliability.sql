-- uses: student_problem_rates
WITH grid AS (
    SELECT examid, studentid, problemid, coalesce(studentscore, 0) AS mark
    FROM (SELECT DISTINCT examid, studentid FROM student_problem_rates)
    JOIN (SELECT DISTINCT examid, problemid FROM student_problem_rates) USING (examid)
    LEFT JOIN student_problem_rates USING (examid, studentid, problemid))
SELECT examid, n_students, k AS n_problems, sign(raw) * floor((abs(raw) + 1e-9) * 1e4 + 0.5) / 1e4 AS alpha
FROM (
    SELECT *, CASE WHEN k > 1 AND t >= 1e-9 THEN k / (k - 1) * (1 - p / t) END AS raw
    FROM (
        SELECT examid, count(*) AS k, sum(v) AS p
        FROM (SELECT examid, var_pop(mark) AS v FROM grid GROUP BY examid, problemid) GROUP BY examid)
    JOIN (
        SELECT examid, count(*) AS n_students, var_pop(total) AS t
        FROM (SELECT examid, sum(mark) AS total FROM grid GROUP BY examid, studentid) GROUP BY examid
    ) USING (examid))
