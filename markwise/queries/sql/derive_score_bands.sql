-- uses: class_roster
WITH sittings AS (SELECT * FROM class_roster WHERE totalscore BETWEEN 0 AND 150),
distances AS (
    SELECT a.totalscore::int AS totalscore, min(abs(a.totalscore - b.totalscore)) AS distance
    FROM sittings a JOIN sittings b USING (examid, schoolid, classesid)
    WHERE a.studentid <> b.studentid AND a.totalscore = floor(a.totalscore)
    GROUP BY examid, a.studentid, a.totalscore),
reaches AS (
    SELECT totalscore, reach, count(*) AS n_sittings, count(*) FILTER (distance <= reach + 1e-9) AS n_covered
    FROM distances, range(151) AS whole(reach) GROUP BY ALL HAVING 10 * n_covered >= 9 * n_sittings)
SELECT totalscore, greatest(totalscore - reach, 0)::int AS interval_min, least(totalscore + reach, 150)::int AS interval_max,
    n_sittings, n_covered
FROM reaches QUALIFY reach = min(reach) OVER (PARTITION BY totalscore)
