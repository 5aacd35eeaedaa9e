-- uses: point_study_plan
SELECT md5(concat_ws(':', 'feed_point_plan',
           strlen(examid), examid, strlen(studentid), studentid, strlen(pointid), pointid)) AS id,
       examid, studentid, pointid,
       CAST(trunc((baseline - rate + 1e-9) * 100) AS INTEGER) AS gap_pct, t_value,
       CAST(trunc((rate + sign(rate) * 1e-9) * 100) AS INTEGER) AS rate_pct,
       CAST(trunc((baseline + sign(baseline) * 1e-9) * 100) AS INTEGER) AS baseline_pct, 1 AS flag
FROM point_study_plan
