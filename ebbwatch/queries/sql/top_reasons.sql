-- needs: ranked_reasons
SELECT $series,
       max(reason_text) FILTER (reason_rank = 1) AS reason_1,
       max(reason_text) FILTER (reason_rank = 2) AS reason_2,
       max(reason_text) FILTER (reason_rank = 3) AS reason_3,
       string_agg(reason_text, ' | ' ORDER BY reason_rank) AS reason_summary
FROM ranked_reasons
WHERE reason_rank <= 3
GROUP BY ALL
