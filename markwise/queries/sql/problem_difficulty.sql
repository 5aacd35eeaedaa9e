-- uses: student_problem_rates
SELECT * EXCLUDE (mean), sign(mean) * floor((abs(mean) + 1e-9) * 1e2 + 0.5) / 1e2 AS studentscorerate_avg,
       CASE WHEN mean - 0.7 > 1e-9 THEN 1 ELSE 0 END AS problemtag
FROM (
    SELECT examid, schoolid, classesid, problemid, problemnumber, problemscore, avg(problemrate) AS mean
    FROM student_problem_rates GROUP BY ALL)
