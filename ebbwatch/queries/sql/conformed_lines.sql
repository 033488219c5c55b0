-- needs: matched_lines
SELECT * EXCLUDE (stages_passed) FROM matched_lines WHERE stages_passed = 4
