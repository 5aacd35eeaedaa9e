-- uses: class_roster
SELECT md5(concat_ws(':', 'feed_school_scores',
           strlen(examid), examid, strlen(schoolid), schoolid)) AS id,
       examid, schoolid, count(*) AS n_students, count(DISTINCT classesid) AS n_classes,
       avg(totalscore) AS mean_total, min(totalscore) AS min_total, max(totalscore) AS max_total,
       stddev_pop(totalscore) AS std
FROM class_roster GROUP BY examid, schoolid
