-- needs: grain_recency
SELECT * FROM grain_recency WHERE category <> ''
