-- uses: point_study_plan
SELECT examid, schoolid, classesid,
       CAST(row_number() OVER (
           PARTITION BY examid, schoolid, classesid
           ORDER BY sign(recoverable_marks) * floor((abs(recoverable_marks) + 1e-9) * 1e6 + 0.5) DESC NULLS LAST,
               pointid) AS INTEGER) AS position,
       pointid, n_students, recoverable_marks, mean_hours
FROM (
    SELECT examid, schoolid, classesid, pointid, count(*) AS n_students,
           sum(differencescore) AS recoverable_marks, avg(t_value) AS mean_hours
    FROM point_study_plan GROUP BY ALL)
QUALIFY position <= 5
