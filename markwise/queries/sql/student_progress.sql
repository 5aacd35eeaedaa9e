-- uses: class_roster
SELECT studentid, examid, examdate, CAST(row_number() OVER history AS INTEGER) AS exam_no, rate,
       lag(rate) OVER history AS previous_rate,
       CAST(examdate - lag(examdate) OVER history AS INTEGER) AS days_since,
       avg(rate) OVER (history ROWS 2 PRECEDING) AS recent_rate, max(rate) OVER history AS best_rate
FROM (
    SELECT *, totalscore / examtotalscore AS rate
    FROM class_roster JOIN exams USING (examid)
    WHERE totalscore IS NOT NULL AND examdate IS NOT NULL AND examtotalscore > 0)
WINDOW history AS (PARTITION BY studentid ORDER BY examdate, examid)
