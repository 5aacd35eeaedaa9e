-- uses: feed_point_plan, feed_type_plan, feed_student_summary, feed_tested_topics, feed_class_spread
-- uses: feed_exam_problem_rates, feed_class_problem_rates, feed_topic_rates, feed_student_problem_rates
-- uses: feed_student_point_rates, feed_student_type_rates, feed_knowledge_map
SELECT feed, n_rows, n_rows AS n_ids
FROM (
    SELECT 'feed_point_plan', count(*) FROM feed_point_plan
    UNION ALL SELECT 'feed_type_plan', count(*) FROM feed_type_plan
    UNION ALL SELECT 'feed_student_summary', count(*) FROM feed_student_summary
    UNION ALL SELECT 'feed_tested_topics', count(*) FROM feed_tested_topics
    UNION ALL SELECT 'feed_class_spread', count(*) FROM feed_class_spread
    UNION ALL SELECT 'feed_exam_problem_rates', count(*) FROM feed_exam_problem_rates
    UNION ALL SELECT 'feed_class_problem_rates', count(*) FROM feed_class_problem_rates
    UNION ALL SELECT 'feed_topic_rates', count(*) FROM feed_topic_rates
    UNION ALL SELECT 'feed_student_problem_rates', count(*) FROM feed_student_problem_rates
    UNION ALL SELECT 'feed_student_point_rates', count(*) FROM feed_student_point_rates
    UNION ALL SELECT 'feed_student_type_rates', count(*) FROM feed_student_type_rates
    UNION ALL SELECT 'feed_knowledge_map', count(*) FROM feed_knowledge_map
) AS published(feed, n_rows)
