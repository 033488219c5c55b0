-- needs: grain_trends
SELECT * FROM grain_trends WHERE category <> ''
