-- uses: current_marks
WITH sat AS (
    SELECT examid, studentid, count(*) AS n_marks, ltrim(trim(studentid, ' '), '0') AS bare FROM current_marks GROUP BY ALL),
register AS (SELECT DISTINCT *, nullif(ltrim(trim(studentid, ' '), '0'), '') AS bare FROM students),
strays AS (
    SELECT *, (SELECT count(*) FROM register r WHERE r.bare = s.bare) AS n_candidates,
        (SELECT count(*) FROM sat o WHERE o.examid = s.examid AND o.bare = s.bare) AS n_alike
    FROM sat s ANTI JOIN students USING (studentid))
SELECT examid, s.studentid, n_marks, n_candidates,
    CASE WHEN n_candidates = 0 THEN 'unmatched' WHEN n_candidates > 1 THEN 'ambiguous'
        WHEN n_alike > 1 THEN 'conflict' ELSE 'resolved' END AS status,
    r.studentid AS matched_id,
    if(n_candidates = 1, coalesce(r.schoolid, 'unknown'), NULL) AS schoolid,
    if(n_candidates = 1, coalesce(r.classesid, 'unknown'), NULL) AS classesid
FROM strays s LEFT JOIN register r ON r.bare = s.bare AND n_candidates = 1
