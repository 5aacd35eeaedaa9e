-- uses: class_roster, current_marks
SELECT examid, schoolid, classesid, count(*) AS n_students, avg(totalscore) AS mean_total,
       max(totalscore) AS max_total, stddev_pop(totalscore) AS std, last_uploadedat
FROM class_roster
JOIN (
    SELECT examid, schoolid, classesid, max(uploadedat) AS last_uploadedat
    FROM current_marks GROUP BY ALL) USING (examid, schoolid, classesid)
GROUP BY ALL
