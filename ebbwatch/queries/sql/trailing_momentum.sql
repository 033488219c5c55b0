-- needs: grain_momentum
SELECT * FROM grain_momentum WHERE category <> ''
