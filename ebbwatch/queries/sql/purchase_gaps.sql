-- needs: grain_gaps
SELECT * FROM grain_gaps WHERE category <> ''
