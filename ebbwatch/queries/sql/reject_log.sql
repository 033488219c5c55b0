-- needs: latest_monday
SELECT $series, snapshot_dt, score_ineligible_reason, customer_group, recency_days, n_gaps_running,
       active_months_12_g
FROM latest_monday JOIN location_attrs USING (customer, zipcode)
WHERE score_eligible = 0
