SELECT totalscore, interval_min, interval_max, count(*) AS n_copies,
       totalscore IS NOT NULL AND coalesce(interval_min <= interval_max, false) AS usable
FROM score_bands GROUP BY totalscore, interval_min, interval_max
