-- The 14-column serving rows of October 2026, counters as INT (DuckDB).
SELECT CASE WHEN regexp_full_match(rt_status_user_followers_count, '[+-]?[0-9]+') THEN TRY_CAST(rt_status_user_followers_count AS INTEGER) END AS rt_status_user_followers_count,
       CASE WHEN regexp_full_match(rt_status_user_friends_count, '[+-]?[0-9]+') THEN TRY_CAST(rt_status_user_friends_count AS INTEGER) END AS rt_status_user_friends_count,
       CASE WHEN regexp_full_match(rt_status_user_statuses_count, '[+-]?[0-9]+') THEN TRY_CAST(rt_status_user_statuses_count AS INTEGER) END AS rt_status_user_statuses_count,
       CASE WHEN regexp_full_match(rt_status_retweet_count, '[+-]?[0-9]+') THEN TRY_CAST(rt_status_retweet_count AS INTEGER) END AS rt_status_retweet_count,
       CASE WHEN regexp_full_match(rt_status_user_listed_count, '[+-]?[0-9]+') THEN TRY_CAST(rt_status_user_listed_count AS INTEGER) END AS rt_status_user_listed_count,
       rt_status_user_id,
       rt_status_created_at,
       status_created_at,
       rt_status_user_name,
       CASE WHEN regexp_full_match(rt_status_user_favourites_count, '[+-]?[0-9]+') THEN TRY_CAST(rt_status_user_favourites_count AS INTEGER) END AS rt_status_user_favourites_count,
       status_id,
       rt_status_text,
       rt_status_user_location,
       CASE WHEN regexp_full_match(sentiment, '[+-]?[0-9]+') THEN TRY_CAST(sentiment AS INTEGER) END AS sentiment
FROM landed_records
WHERE status_id <> 'None' AND regexp_matches(landing_file, '^[^/]+/2026/10/')
