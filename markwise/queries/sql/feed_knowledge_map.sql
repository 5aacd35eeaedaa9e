-- uses: point_study_plan
SELECT md5(concat_ws(':', 'feed_knowledge_map',
           strlen(examid), examid, strlen(studentid), studentid, strlen(pointid), pointid)) AS id,
       examid, studentid, pointid, CAST(trunc((rate + sign(rate) * 1e-9) * 100) AS INTEGER) AS rate_pct,
       parentid, topid
FROM point_study_plan JOIN point_values USING (examid, pointid)
