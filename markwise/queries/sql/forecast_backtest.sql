-- uses: entrance_score_forecast
SELECT syllabusid, n_assumed, count(*) AS n_forecasts, avg(scaled) AS mean_forecast,
       avg(entrancescore) AS mean_result, avg(abs(scaled - entrancescore)) AS mae,
       sqrt(avg(pow(scaled - entrancescore, 2))) AS rmse
FROM (
    SELECT examid, studentid, syllabusid, entrancescore, predicted_score / examtotalscore * 150 AS scaled,
           CAST(count(*) FILTER (is_rated IS NULL) AS INTEGER) AS n_assumed
    FROM entrance_score_forecast
    JOIN entrance_results USING (studentid)
    JOIN syllabus_blueprint USING (examid)
    LEFT JOIN (
        SELECT DISTINCT examid, studentid, topicname, true AS is_rated
        FROM student_topic_mastery WHERE topicrate IS NOT NULL) USING (examid, studentid, topicname)
    WHERE predicted_score IS NOT NULL AND examtotalscore > 0 AND entrancescore IS NOT NULL
    GROUP BY ALL)
GROUP BY ALL
