WITH @candidates
SELECT * EXCLUDE (place) FROM candidates WHERE place = 1
