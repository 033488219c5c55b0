-- needs: drift_psi, retraining_decisions, classification_report
SELECT p.snapshot_dt, (row_number() OVER (ORDER BY round(psi, 9) DESC, feature_name))::INT AS psi_rank,
       feature_name, psi, status, is_critical, arg_max(status, psi) OVER () AS overall_status, decision,
       trigger_features, m.snapshot_dt AS matured_dt, auc AS matured_auc,
       average_precision AS matured_average_precision
FROM drift_psi p
JOIN (SELECT * FROM retraining_decisions ORDER BY snapshot_dt DESC LIMIT 1) USING (snapshot_dt)
LEFT JOIN (SELECT * FROM classification_report WHERE row_count >= 100 ORDER BY snapshot_dt DESC LIMIT 1) m ON true
