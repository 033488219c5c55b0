-- needs: history_distributions
SELECT * EXCLUDE (history) FROM history_distributions WHERE history = 'logged'
