-- Typed, deduplicated retweets from landing records (DuckDB).
WITH parsed AS (
  SELECT
    searched_names AS topic,
    CASE WHEN regexp_full_match(status_id, '[+-]?[0-9]+') THEN TRY_CAST(status_id AS BIGINT) END AS status_id,
    CASE WHEN regexp_full_match(status_created_at, '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
         THEN try_strptime(status_created_at, '%a %b %d %H:%M:%S +0000 %Y') END AS retweeted_at,
    CASE WHEN regexp_full_match(rt_status_id, '[+-]?[0-9]+') THEN TRY_CAST(rt_status_id AS BIGINT) END AS post_id,
    CASE WHEN regexp_full_match(rt_status_created_at, '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
         THEN try_strptime(rt_status_created_at, '%a %b %d %H:%M:%S +0000 %Y') END AS post_created_at,
    CASE WHEN regexp_full_match(rt_status_user_id, '[+-]?[0-9]+') THEN TRY_CAST(rt_status_user_id AS BIGINT) END AS author_id,
    CASE WHEN regexp_full_match(retweeter_id, '[+-]?[0-9]+') THEN TRY_CAST(retweeter_id AS BIGINT) END AS retweeter_id,
    CASE WHEN regexp_full_match(rt_status_retweet_count, '[+-]?[0-9]+') THEN TRY_CAST(rt_status_retweet_count AS BIGINT) END AS retweet_count,
    CASE WHEN regexp_full_match(rt_status_favorite_count, '[+-]?[0-9]+') THEN TRY_CAST(rt_status_favorite_count AS BIGINT) END AS favorite_count,
    CASE WHEN regexp_full_match(rt_status_user_followers_count, '[+-]?[0-9]+') THEN TRY_CAST(rt_status_user_followers_count AS BIGINT) END AS followers,
    CASE WHEN regexp_full_match(rt_status_user_friends_count, '[+-]?[0-9]+') THEN TRY_CAST(rt_status_user_friends_count AS BIGINT) END AS friends,
    CASE WHEN regexp_full_match(rt_status_user_favourites_count, '[+-]?[0-9]+') THEN TRY_CAST(rt_status_user_favourites_count AS BIGINT) END AS favourites,
    CASE WHEN regexp_full_match(rt_status_user_listed_count, '[+-]?[0-9]+') THEN TRY_CAST(rt_status_user_listed_count AS BIGINT) END AS listed,
    CASE WHEN regexp_full_match(rt_status_user_statuses_count, '[+-]?[0-9]+') THEN TRY_CAST(rt_status_user_statuses_count AS BIGINT) END AS statuses,
    CASE WHEN rt_status_user_location <> 'None' THEN rt_status_user_location END AS location,
    rt_status_user_name AS author_name,
    rt_status_user_screen_name AS screen_name,
    rt_status_text AS text,
    CASE WHEN sentiment IN ('1', '0', '-1') THEN CAST(sentiment AS INTEGER) END AS sentiment,
    timezone('UTC', landed_at) AS landed_at,
    landing_file
  FROM landed_records
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY topic, status_id
    ORDER BY landed_at NULLS FIRST, landing_file NULLS FIRST, retweeted_at NULLS FIRST, post_id NULLS FIRST,
             post_created_at NULLS FIRST, author_id NULLS FIRST, retweeter_id NULLS FIRST, retweet_count NULLS FIRST,
             favorite_count NULLS FIRST, followers NULLS FIRST, friends NULLS FIRST, favourites NULLS FIRST,
             listed NULLS FIRST, statuses NULLS FIRST, location NULLS FIRST, author_name NULLS FIRST,
             screen_name NULLS FIRST, text NULLS FIRST, sentiment NULLS FIRST) AS rn
  FROM parsed
  WHERE status_id IS NOT NULL
)
SELECT topic, status_id, retweeted_at, post_id, post_created_at, author_id, retweeter_id, retweet_count,
       favorite_count, followers, friends, favourites, listed, statuses, location, author_name, screen_name,
       text, sentiment, landed_at
FROM ranked
WHERE rn = 1
