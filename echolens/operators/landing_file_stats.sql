-- Rows, bad ids and event-time range per landed file (DuckDB).
SELECT landing_file, split_part(landing_file, '/', 1) AS topic, count(*) AS row_count,
       count(*) FILTER (WHERE status_id = 'None') AS none_ids, timezone('UTC', min(landed_at)) AS landed_at,
       min(CASE WHEN regexp_full_match(status_created_at, '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}') THEN try_strptime(status_created_at, '%a %b %d %H:%M:%S +0000 %Y') END) AS first_event, max(CASE WHEN regexp_full_match(status_created_at, '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}') THEN try_strptime(status_created_at, '%a %b %d %H:%M:%S +0000 %Y') END) AS last_event
FROM landed_records GROUP BY landing_file
