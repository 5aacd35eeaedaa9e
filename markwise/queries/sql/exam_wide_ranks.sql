-- uses: class_roster
SELECT examid, studentid, schoolid, totalscore, schoolrank, examrank, percentile
FROM class_roster
LEFT JOIN (
    SELECT examid, studentid,
           count(*) OVER (PARTITION BY examid, schoolid ORDER BY totalscore DESC) AS schoolrank,
           count(*) OVER (PARTITION BY examid ORDER BY totalscore DESC) AS examrank,
           100 * (rank() OVER (PARTITION BY examid ORDER BY totalscore) - 1)
               / count(*) OVER (PARTITION BY examid) AS percentile
    FROM class_roster WHERE totalscore IS NOT NULL) USING (examid, studentid)
