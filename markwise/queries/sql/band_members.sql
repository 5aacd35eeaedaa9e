-- uses: class_roster
SELECT DISTINCT examid, studentid, b.totalscore AS anchor
FROM class_roster r JOIN score_bands b ON r.totalscore BETWEEN interval_min AND interval_max
WHERE b.totalscore IS NOT NULL
