-- uses: exam_topic_mastery
SELECT md5(concat_ws(':', 'feed_topic_rates',
           strlen(examid), examid, strlen(topid), topid)) AS id,
       examid, topid, CAST(trunc((topicrate + sign(topicrate) * 1e-9) * 100) AS INTEGER) AS rate_pct
FROM exam_topic_mastery
