-- needs: latest_monday
SELECT (row_number() OVER (ORDER BY ratio_recency_to_cycle DESC, spend_365 DESC, $series))::INT AS overdue_rank,
       $series, last_purchase_dt, recency_days, median_cycle_days, ratio_recency_to_cycle, spend_365
FROM latest_monday
WHERE score_eligible = 1
QUALIFY overdue_rank <= 100
