-- Landed counter values that the serving casts turn into null, by column and cause (DuckDB).
WITH v AS (SELECT unnest([{'c': 'rt_status_user_followers_count', 'v': rt_status_user_followers_count}, {'c': 'rt_status_user_friends_count', 'v': rt_status_user_friends_count}, {'c': 'rt_status_user_statuses_count', 'v': rt_status_user_statuses_count}, {'c': 'rt_status_retweet_count', 'v': rt_status_retweet_count}, {'c': 'rt_status_user_listed_count', 'v': rt_status_user_listed_count}, {'c': 'rt_status_user_favourites_count', 'v': rt_status_user_favourites_count}, {'c': 'sentiment', 'v': sentiment}]) AS p FROM landed_records WHERE status_id <> 'None'),
c AS (
  SELECT p.c AS column_name,
         CASE WHEN p.v IS NULL OR p.v = 'None' THEN 'none'
              WHEN regexp_full_match(p.v, '[ \t\n\x0B\f\r]*') THEN 'empty'
              WHEN regexp_full_match(p.v, '[+-]?[0-9]+') AND TRY_CAST(p.v AS INTEGER) IS NULL THEN 'overflow'
              WHEN NOT regexp_full_match(p.v, '[+-]?[0-9]+') THEN 'not_integer' END AS cause
  FROM v
)
SELECT column_name, cause, count(*) AS row_count FROM c WHERE cause IS NOT NULL GROUP BY 1, 2
