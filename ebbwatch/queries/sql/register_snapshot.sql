WITH registered AS (
    SELECT dataset_name, snapshot_week, batch_id, status, row_count, error_message
    FROM snapshot_registry
    WHERE NOT (dataset_name = 'master_weekly' AND snapshot_week = DATE '2026-09-21')
    UNION ALL
    SELECT 'master_weekly', DATE '2026-09-21', 'LOCAL_BATCH_20260921_060000', 'SUCCESS', count(*), NULL
    FROM factsalesinvoice
)
SELECT *, row_number() OVER (
           ORDER BY dataset_name = 'master_weekly' AND status = 'SUCCESS' DESC, snapshot_week DESC
       ) = 1 AS is_latest_good
FROM registered
