-- uses: exam_problems
SELECT examid, problemid, questiontypeid
FROM exam_problems JOIN problem_types USING (problemid) WHERE questiontypeid IS NOT NULL
