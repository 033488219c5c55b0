-- needs: history_decisions
SELECT * EXCLUDE (history) FROM history_decisions WHERE history = 'logged'
