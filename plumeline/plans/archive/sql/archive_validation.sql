SELECT row_id, reasons = '' AS valid, reasons
FROM (
    SELECT row_id, concat_ws(',',
        CASE WHEN coalesce(location, '') = '' THEN 'no_location' END,
        CASE WHEN ugm3_factor IS NULL THEN 'unknown_unit' END,
        CASE WHEN ts IS NULL THEN 'bad_time' END,
        CASE WHEN ts > received_at THEN 'future_time' END,
        CASE WHEN ts <> local_ts THEN 'clock_mismatch' END,
        CASE WHEN NOT is_usable THEN 'bad_value' END,
        CASE WHEN coalesce(latitude, longitude) IS NOT NULL AND NOT on_globe THEN 'bad_position' END
    ) AS reasons
    FROM archive_rows LEFT JOIN parameter_units USING (parameter, unit)
)
