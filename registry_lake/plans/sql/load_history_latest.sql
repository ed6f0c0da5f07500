-- Each load's final audit row; a load that never finished shows its IN_PROGRESS row.
WITH h AS (
    SELECT DISTINCT * FROM load_history WHERE end_time IS NOT NULL OR status = 'IN_PROGRESS'
)
SELECT load_id, start_time, end_time, records_processed, status, error_message FROM (
    SELECT *, row_number() OVER (
        PARTITION BY load_id
        ORDER BY end_time IS NULL, end_time DESC,
                 CASE status WHEN 'COMPLETED' THEN 0 WHEN 'ERROR' THEN 1 ELSE 2 END,
                 records_processed NULLS LAST, start_time DESC, error_message NULLS LAST) AS rn
    FROM h
) WHERE rn = 1
