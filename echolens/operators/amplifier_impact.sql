-- Further retweets that each user's own retweets set off, by walking from every retweet up to all its ancestors (DuckDB).
-- uses: typed_retweets
WITH RECURSIVE p AS (SELECT DISTINCT follower_id, followee_id FROM follows WHERE follower_id <> followee_id),
kept AS (
  SELECT topic, post_id, retweeter_id AS u, min(struct_pack(t := retweeted_at, s := status_id)) AS k FROM typed_retweets
  WHERE retweeter_id IS NOT NULL AND retweeter_id IS DISTINCT FROM author_id GROUP BY 1, 2, 3
),
par AS (
  SELECT k.topic, k.post_id, k.u, arg_max(v.u, v.k) AS parent
  FROM kept k JOIN p ON p.follower_id = k.u
  JOIN kept v ON v.topic = k.topic AND v.post_id = k.post_id AND v.u = p.followee_id AND v.k < k.k
  GROUP BY 1, 2, 3
),
up AS (
  SELECT topic, post_id, u, parent AS above, 1 AS distance FROM par
  UNION ALL
  SELECT up.topic, up.post_id, up.u, par.parent, distance + 1
  FROM up JOIN par ON par.topic = up.topic AND par.post_id = up.post_id AND par.u = up.above
),
below AS (SELECT topic, above AS u, count(*) FILTER (WHERE distance = 1) AS direct, count(*) AS triggered, max(distance) AS layers FROM up GROUP BY 1, 2),
n AS (SELECT topic, u, count(*) AS retweets FROM kept GROUP BY 1, 2)
SELECT n.topic, n.u AS user_id, retweets, coalesce(direct, 0) AS direct, coalesce(triggered, 0) AS triggered, CAST(coalesce(layers, 0) AS INTEGER) AS max_layers
FROM n LEFT JOIN below b ON b.topic = n.topic AND b.u = n.u
