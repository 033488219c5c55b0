-- needs: grain_weeks, grain_gaps
SELECT $series, snapshot_dt,
       count(*) FILTER (purchase_dt BETWEEN snapshot_dt + 15 AND snapshot_dt + 194) AS future_days
FROM grain_weeks JOIN grain_gaps USING ($series)
GROUP BY $series, snapshot_dt
