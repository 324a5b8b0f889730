-- Newest observed profile of each author per topic (DuckDB).
-- uses: typed_retweets
SELECT topic, author_id, followers, friends, favourites, listed, statuses, location, author_name, screen_name, as_of
FROM (
  SELECT *, retweeted_at AS as_of,
         row_number() OVER (PARTITION BY topic, author_id ORDER BY retweeted_at DESC NULLS LAST, status_id DESC) AS rn
  FROM typed_retweets
)
WHERE rn = 1
