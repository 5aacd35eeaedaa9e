-- uses: current_marks
SELECT examid, schoolid, classesid, studentid, problemid, problemnumber, studentscore, problemscore,
       studentscore / nullif(problemscore, 0) AS problemrate
FROM current_marks JOIN problems USING (examid, problemnumber)
