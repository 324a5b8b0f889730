-- The author dimension after merging each author's newest landed snapshot (DuckDB).
-- uses: typed_retweets
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY retweeted_at DESC NULLS LAST, status_id DESC, topic DESC) AS rn
    FROM typed_retweets WHERE author_id IS NOT NULL
  ) WHERE rn = 1
),
o AS (SELECT *, timezone('UTC', updated_at) AS upd FROM author_profiles),
j AS (
  SELECT o.*, s.author_id AS s_id, s.screen_name AS s_screen, s.author_name AS s_name, s.location AS s_loc,
         s.followers, s.friends, s.favourites, s.listed, s.statuses, s.retweeted_at AS s_at,
         s.author_id IS NOT NULL AND (o.author_id IS NULL OR s.retweeted_at > o.upd) AS newer
  FROM o FULL JOIN s ON o.author_id = s.author_id
)
SELECT coalesce(author_id, s_id) AS author_id,
       CASE WHEN newer THEN s_screen ELSE screen_name END AS screen_name,
       CASE WHEN newer THEN s_name ELSE name END AS name,
       CASE WHEN newer THEN s_loc ELSE location END AS location,
       CASE WHEN newer THEN coalesce(followers, followers_count) ELSE followers_count END AS followers_count,
       CASE WHEN newer THEN coalesce(friends, friends_count) ELSE friends_count END AS friends_count,
       CASE WHEN newer THEN coalesce(favourites, favourites_count) ELSE favourites_count END AS favourites_count,
       CASE WHEN newer THEN coalesce(listed, listed_count) ELSE listed_count END AS listed_count,
       CASE WHEN newer THEN coalesce(statuses, statuses_count) ELSE statuses_count END AS statuses_count,
       CASE WHEN newer THEN s_at ELSE upd END AS updated_at
FROM j
