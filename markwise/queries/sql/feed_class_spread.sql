-- uses: class_roster
SELECT md5(concat_ws(':', 'feed_class_spread',
           strlen(examid), examid, strlen(schoolid), schoolid, strlen(classesid), classesid)) AS id,
       examid, schoolid, classesid, stddev_pop(totalscore) AS std
FROM class_roster GROUP BY examid, schoolid, classesid
