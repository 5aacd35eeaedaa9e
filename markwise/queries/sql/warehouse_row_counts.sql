-- uses: target_scores, difficulty_profile, class_topic_mastery, type_study_plan, entrance_score_ceiling
SELECT tablename, examid, count(*) AS n_rows
FROM (
    SELECT 'current_marks', examid FROM current_marks
    UNION ALL SELECT 'exam_context', examid FROM exam_context
    UNION ALL SELECT 'class_roster', examid FROM class_roster
    UNION ALL SELECT 'target_scores', examid FROM target_scores
    UNION ALL SELECT 'student_problem_rates', examid FROM student_problem_rates
    UNION ALL SELECT 'problem_difficulty', examid FROM problem_difficulty
    UNION ALL SELECT 'difficulty_profile', examid FROM difficulty_profile
    UNION ALL SELECT 'point_weights', examid FROM point_weights
    UNION ALL SELECT 'point_values', examid FROM point_values
    UNION ALL SELECT 'student_point_mastery', examid FROM student_point_mastery
    UNION ALL SELECT 'topic_values', examid FROM topic_values
    UNION ALL SELECT 'student_topic_mastery', examid FROM student_topic_mastery
    UNION ALL SELECT 'class_topic_mastery', examid FROM class_topic_mastery
    UNION ALL SELECT 'type_weights', examid FROM type_weights
    UNION ALL SELECT 'type_values', examid FROM type_values
    UNION ALL SELECT 'student_type_mastery', examid FROM student_type_mastery
    UNION ALL SELECT 'point_band_baselines', examid FROM point_band_baselines
    UNION ALL SELECT 'point_gaps', examid FROM point_gaps
    UNION ALL SELECT 'point_study_plan', examid FROM point_study_plan
    UNION ALL SELECT 'type_band_baselines', examid FROM type_band_baselines
    UNION ALL SELECT 'type_study_plan', examid FROM type_study_plan
    UNION ALL SELECT 'entrance_score_forecast', examid FROM entrance_score_forecast
    UNION ALL SELECT 'entrance_score_ceiling', examid FROM entrance_score_ceiling
) AS stored(tablename, examid)
GROUP BY ALL
