-- Each distinct post text cleaned like the scorer's input (DuckDB).
SELECT text, trim(regexp_replace(regexp_replace(text, '@[A-Za-z0-9]+|[^A-Za-z0-9 \t] | [A-Za-z0-9_]+://[^ \t\n\x0B\f\r]+', ' ', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g')) AS cleaned FROM (SELECT DISTINCT rt_status_text AS text FROM landed_records)
