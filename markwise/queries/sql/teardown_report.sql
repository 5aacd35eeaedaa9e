-- uses: problem_difficulty, point_values, feed_student_summary
SELECT tablename, n_rows_before, tablename = 'feed_student_summary' AS present,
       CASE WHEN present THEN n_rows_before END AS n_rows_after
FROM (
    SELECT 'current_marks', count(*) FROM current_marks
    UNION ALL SELECT 'class_roster', count(*) FROM class_roster
    UNION ALL SELECT 'student_problem_rates', count(*) FROM student_problem_rates
    UNION ALL SELECT 'problem_difficulty', count(*) FROM problem_difficulty
    UNION ALL SELECT 'point_values', count(*) FROM point_values
    UNION ALL SELECT 'feed_student_summary', count(*) FROM feed_student_summary
) AS stored(tablename, n_rows_before)
