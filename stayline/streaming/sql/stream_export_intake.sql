-- The quality ledger of every export file.
SELECT file_name, count(*) FILTER (outcome = 'skipped') AS n_skipped, count(*) FILTER (outcome = 'loaded') AS n_loaded,
    count(*) FILTER (outcome = 'malformed') AS n_malformed,
    count(*) FILTER (outcome = 'loaded' AND NOT is_valid) AS n_invalid, n_loaded >= 5000 AS enough_rows
FROM (SELECT *, {{is_valid_snapshot_row}} AS is_valid FROM {{parsed_export_lines}}) GROUP BY file_name
