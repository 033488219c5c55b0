-- needs: row_scores
SELECT $series, snapshot_dt, p_14, risk_tier FROM row_scores WHERE score_eligible = 1
