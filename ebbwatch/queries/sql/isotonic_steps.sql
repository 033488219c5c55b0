-- needs: row_scores
-- The best fit that never falls is the slope of the lower convex hull of the running totals, found corner by corner.
WITH RECURSIVE totals AS MATERIALIZED (
    SELECT DISTINCT p_14, count(*) OVER so_far AS size, (sum(label) OVER so_far)::BIGINT AS losses
    FROM row_scores WHERE split = 'valid'
    WINDOW so_far AS (ORDER BY p_14)
), corners(size, losses, slope) AS (
    SELECT 0::BIGINT, 0::BIGINT, NULL::DOUBLE
    UNION ALL (
        SELECT t.size, t.losses, (t.losses - c.losses) / (t.size - c.size) AS rate
        FROM corners c JOIN totals t ON t.size > c.size
        ORDER BY rate, t.size DESC LIMIT 1
    )
)
SELECT p_14, slope AS fitted FROM totals t ASOF JOIN corners c ON t.size <= c.size
