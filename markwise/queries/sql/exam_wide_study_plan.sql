-- uses: exam_wide_gaps
SELECT examid, studentid, pointid, n_students,
       rate, baseline, difference, t_value, differencescore, priority,
       CAST(row_number() OVER (
           PARTITION BY examid, studentid
           ORDER BY sign(priority) * floor((abs(priority) + 1e-9) * 1e6 + 0.5) DESC NULLS LAST,
               pointid) AS INTEGER) AS position
FROM (
    SELECT g.*, frequency,
           4 * (pow(baseline - 0.5, 3) - pow(rate - 0.5, 3)) * classhour AS hours,
           sign(hours) * floor((abs(hours) + 1e-9) * 2 + 0.5) / 2 + 0.5 AS t_value,
           difference * pointscore AS differencescore,
           differencescore * frequency / nullif(t_value, 0) AS priority
    FROM exam_wide_gaps g JOIN point_values USING (examid, pointid))
