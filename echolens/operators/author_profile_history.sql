-- Validity intervals of each author's profile states (DuckDB, one window per author).
-- uses: typed_retweets
WITH st AS (
  SELECT author_id, screen_name, name, location, timezone('UTC', updated_at) AS ts, CAST(NULL AS BIGINT) AS seq FROM author_profiles
  UNION ALL
  SELECT author_id, screen_name, author_name, location, retweeted_at, status_id FROM typed_retweets
),
o AS (
  SELECT *, row_number() OVER w AS rn,
         lag(screen_name) OVER w AS p1, lag(name) OVER w AS p2, lag(location) OVER w AS p3
  FROM st WHERE author_id IS NOT NULL
  WINDOW w AS (PARTITION BY author_id ORDER BY ts ASC NULLS FIRST, seq ASC NULLS FIRST)
),
c AS (
  SELECT *, sum(CASE WHEN rn = 1 OR p1 IS DISTINCT FROM screen_name OR p2 IS DISTINCT FROM name OR p3 IS DISTINCT FROM location
                     THEN 1 ELSE 0 END) OVER (PARTITION BY author_id ORDER BY ts ASC NULLS FIRST, seq ASC NULLS FIRST
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM o
),
r AS (SELECT * FROM c WHERE rn = 1 OR p1 IS DISTINCT FROM screen_name OR p2 IS DISTINCT FROM name OR p3 IS DISTINCT FROM location)
SELECT author_id, screen_name, name, location, ts AS valid_from,
       lead(ts) OVER (PARTITION BY author_id ORDER BY run) AS valid_to,
       lead(run) OVER (PARTITION BY author_id ORDER BY run) IS NULL AS is_current
FROM r
