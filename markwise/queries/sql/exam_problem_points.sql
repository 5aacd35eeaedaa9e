-- uses: exam_problems
SELECT examid, problemid, pointid
FROM exam_problems JOIN problem_points USING (problemid) WHERE pointid IS NOT NULL
