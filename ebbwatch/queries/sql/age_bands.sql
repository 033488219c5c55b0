-- needs: grain_bands
SELECT * FROM grain_bands WHERE category <> ''
