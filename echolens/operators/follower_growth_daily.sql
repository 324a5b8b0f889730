-- Daily follower count per author and change from the previous observed day (DuckDB).
-- uses: typed_retweets
WITH d AS (
  SELECT author_id, CAST(retweeted_at AS DATE) AS day, followers,
         row_number() OVER (PARTITION BY author_id, CAST(retweeted_at AS DATE)
                            ORDER BY retweeted_at DESC NULLS LAST, status_id DESC, followers DESC) AS rn
  FROM typed_retweets WHERE followers IS NOT NULL
)
SELECT author_id, day, followers,
       followers - lag(followers) OVER (PARTITION BY author_id ORDER BY day ASC NULLS FIRST) AS followers_change
FROM d WHERE rn = 1
