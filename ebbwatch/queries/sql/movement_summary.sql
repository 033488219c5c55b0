-- needs: risk_movement
SELECT movement, sort_order, count(current_dt) AS row_count
FROM (VALUES ('INCREASED', 1), ('DECREASED', 2), ('NEW', 3), ('DROPPED', 4), ('NO CHANGE', 5)) c(movement, sort_order)
LEFT JOIN risk_movement USING (movement)
GROUP BY ALL
