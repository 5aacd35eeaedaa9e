-- uses: class_roster
SELECT examid, schoolid, classesid, studentid, n_registered, n_present
FROM (
    SELECT *, count(*) OVER (PARTITION BY schoolid, classesid) AS n_registered
    FROM (SELECT DISTINCT * FROM students))
JOIN (
    SELECT examid, s.schoolid, s.classesid, count(DISTINCT studentid) AS n_present
    FROM class_roster JOIN students s USING (studentid) GROUP BY ALL) USING (schoolid, classesid)
ANTI JOIN (SELECT examid, studentid FROM class_roster) USING (examid, studentid)
