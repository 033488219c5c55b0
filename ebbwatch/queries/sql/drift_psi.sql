-- needs: history_psi
SELECT * EXCLUDE (history) FROM history_psi WHERE history = 'logged'
