-- needs: reject_log
SELECT score_ineligible_reason AS reason, count(*) AS row_count,
       (row_number() OVER (ORDER BY count(*) DESC, score_ineligible_reason))::INT AS reason_rank
FROM reject_log
GROUP BY 1
