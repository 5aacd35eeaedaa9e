-- uses: student_problem_rates
SELECT examid, problemid, count(*) AS n_students, avg(problemrate) AS mean_rate,
       CASE WHEN mean_rate - 0.7 > 1e-9 THEN 1 ELSE 0 END AS problemtag
FROM student_problem_rates GROUP BY examid, problemid
