-- Retweet cascades inferred through follows: size, depth, non-primary retweets (DuckDB).
-- uses: typed_retweets
WITH RECURSIVE p AS (SELECT follower_id, followee_id, max(crawled_at) AS crawled_at FROM follows WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id GROUP BY follower_id, followee_id),
kept AS (
  SELECT topic, post_id, retweeter_id, retweeted_at AS t, status_id AS s, author_id FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, post_id, retweeter_id
                                 ORDER BY retweeted_at ASC NULLS FIRST, status_id ASC, author_id ASC NULLS FIRST) AS rn
    FROM typed_retweets WHERE retweeter_id IS NOT NULL AND retweeter_id IS DISTINCT FROM author_id
  ) WHERE rn = 1
),
cand AS (
  SELECT k.topic, k.post_id, k.retweeter_id, v.retweeter_id AS parent, v.t AS tv, v.s AS sv
  FROM kept k JOIN p ON p.follower_id = k.retweeter_id
  JOIN kept v ON v.topic = k.topic AND v.post_id = k.post_id AND v.retweeter_id = p.followee_id
  WHERE v.t < k.t OR (v.t = k.t AND v.s < k.s)
),
best AS (
  SELECT topic, post_id, retweeter_id, parent FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, post_id, retweeter_id ORDER BY tv DESC, sv DESC) AS rn FROM cand
  ) WHERE rn = 1
),
par AS (
  SELECT k.topic, k.post_id, k.retweeter_id, k.author_id, b.parent
  FROM kept k LEFT JOIN best b ON b.topic = k.topic AND b.post_id = k.post_id AND b.retweeter_id = k.retweeter_id
),
d AS (
  SELECT topic, post_id, retweeter_id, 1 AS depth FROM par WHERE parent IS NULL
  UNION ALL
  SELECT c.topic, c.post_id, c.retweeter_id, d.depth + 1
  FROM par c JOIN d ON c.topic = d.topic AND c.post_id = d.post_id AND c.parent = d.retweeter_id
),
a AS (SELECT topic, post_id, max(author_id) AS author_id FROM par GROUP BY 1, 2)
SELECT d.topic, d.post_id, a.author_id, count(*) AS size, CAST(max(d.depth) AS INTEGER) AS max_depth,
       count(*) FILTER (WHERE d.depth >= 2) AS non_primary
FROM d JOIN a ON a.topic = d.topic AND a.post_id = d.post_id
GROUP BY d.topic, d.post_id, a.author_id
