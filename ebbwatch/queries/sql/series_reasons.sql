-- needs: ranked_reasons, model_scores
SELECT * FROM ranked_reasons
SEMI JOIN (SELECT * FROM model_scores ORDER BY p_14 DESC, $series LIMIT 1) USING ($series)
WHERE reason_rank <= 12
