-- uses: class_roster
SELECT *, CAST(sum(n_students) OVER (PARTITION BY examid ORDER BY whole_total DESC) AS BIGINT) AS n_at_or_above,
       n_at_or_above / sum(n_students) OVER (PARTITION BY examid) AS share_at_or_above
FROM (
    SELECT examid, CAST(floor(totalscore) AS BIGINT) AS whole_total, count(*) AS n_students
    FROM class_roster WHERE totalscore IS NOT NULL GROUP BY ALL)
