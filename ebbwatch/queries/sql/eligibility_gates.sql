-- needs: grain_gates
SELECT * FROM grain_gates WHERE category <> ''
