-- uses: point_values
SELECT md5(concat_ws(':', 'feed_tested_topics',
           strlen(examid), examid, strlen(schoolid), schoolid, strlen(topid), topid)) AS id,
       examid, schoolid, topid, first_upload >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AS is_new
FROM (
    SELECT examid, coalesce(schoolid, 'unknown') AS schoolid, min(uploadedat) AS first_upload
    FROM usable_lines LEFT JOIN students USING (studentid) GROUP BY ALL)
JOIN (SELECT DISTINCT examid, topid FROM point_values WHERE topid IS NOT NULL) USING (examid)
