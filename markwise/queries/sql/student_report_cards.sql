-- uses: entrance_score_ceiling, target_scores
SELECT r.*, targetscore, predicted_score, total_ceiling, coalesce(n_points, 0) AS n_points,
       coalesce(study_hours, 0) AS study_hours, coalesce(recoverable_marks, 0) AS recoverable_marks,
       coalesce(points[1:3], []) AS first_points
FROM class_roster r
LEFT JOIN target_scores USING (examid, studentid)
LEFT JOIN entrance_score_forecast USING (examid, studentid)
LEFT JOIN (
    SELECT examid, studentid, max(total_ceiling) AS total_ceiling
    FROM entrance_score_ceiling GROUP BY ALL) USING (examid, studentid)
LEFT JOIN (
    SELECT examid, studentid, count(*) AS n_points, sum(t_value) AS study_hours,
           sum(differencescore) AS recoverable_marks, list(pointid ORDER BY position) AS points
    FROM point_study_plan GROUP BY ALL) USING (examid, studentid)
