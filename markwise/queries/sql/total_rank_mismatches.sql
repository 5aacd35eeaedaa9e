-- uses: class_roster, current_marks
SELECT *, coalesce(abs(totalscore - computed_total) > 1e-5, true) AS total_wrong,
       classrank IS DISTINCT FROM computed_rank AS rank_wrong
FROM (
    SELECT examid, schoolid, classesid, studentid, totalscore, computed_total, classrank,
           CAST(count(*) OVER (PARTITION BY examid, schoolid, classesid ORDER BY computed_total DESC) AS INTEGER)
               AS computed_rank
    FROM class_roster
    JOIN (
        SELECT examid, studentid, round(sum(studentscore), 6) AS computed_total
        FROM current_marks GROUP BY ALL) USING (examid, studentid))
WHERE total_wrong OR rank_wrong
