-- uses: point_study_plan, target_scores
SELECT *, cumulative_marks >= needed - 1e-9 AS reached
FROM (
    SELECT examid, studentid, position, pointid, targetscore - t.totalscore AS needed,
           sum(differencescore) OVER plan AS cumulative_marks,
           sum(coalesce(t_value, 0)) OVER plan AS cumulative_hours
    FROM point_study_plan JOIN target_scores t USING (examid, studentid)
    WINDOW plan AS (PARTITION BY examid, studentid ORDER BY position))
WHERE needed > 1e-9
QUALIFY position <= coalesce(min(CASE WHEN reached THEN position END) OVER (PARTITION BY examid, studentid), position)
