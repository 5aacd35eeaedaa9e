-- uses: type_study_plan
SELECT md5(concat_ws(':', 'feed_type_plan',
           strlen(examid), examid, strlen(studentid), studentid, strlen(questiontypeid), questiontypeid)) AS id,
       examid, studentid, questiontypeid, CAST(trunc((rate + sign(rate) * 1e-9) * 100) AS INTEGER) AS rate_pct
FROM type_study_plan
