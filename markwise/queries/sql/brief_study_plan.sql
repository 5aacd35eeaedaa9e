-- uses: point_study_plan
SELECT * EXCLUDE (studentname, totalscore, pointname, frequency) FROM point_study_plan
