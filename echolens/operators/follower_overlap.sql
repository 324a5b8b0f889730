-- Shared followers of each topic's top influencers (DuckDB).
-- uses: top_influencers
WITH p AS (SELECT follower_id, followee_id, max(crawled_at) AS crawled_at FROM follows WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id GROUP BY follower_id, followee_id),
inf AS (SELECT topic, author_id FROM top_influencers),
m AS (SELECT i.topic, i.author_id, p.follower_id FROM inf i JOIN p ON p.followee_id = i.author_id),
sz AS (SELECT topic, author_id, count(*) AS n FROM m GROUP BY 1, 2),
sh AS (SELECT a.topic, a.author_id AS author_a, b.author_id AS author_b, count(*) AS shared
       FROM m a JOIN m b ON a.topic = b.topic AND a.follower_id = b.follower_id AND a.author_id < b.author_id GROUP BY 1, 2, 3),
pr AS (SELECT a.topic, a.author_id AS author_a, b.author_id AS author_b FROM inf a JOIN inf b ON a.topic = b.topic AND a.author_id < b.author_id),
x AS (
  SELECT pr.topic, pr.author_a, pr.author_b, coalesce(sa.n, 0) AS followers_a, coalesce(sb.n, 0) AS followers_b,
         coalesce(sh.shared, 0) AS shared
  FROM pr
  LEFT JOIN sh ON sh.topic = pr.topic AND sh.author_a = pr.author_a AND sh.author_b = pr.author_b
  LEFT JOIN sz sa ON sa.topic = pr.topic AND sa.author_id = pr.author_a
  LEFT JOIN sz sb ON sb.topic = pr.topic AND sb.author_id = pr.author_b
)
SELECT topic, author_a, author_b, followers_a, followers_b, shared,
       CASE WHEN followers_a + followers_b - shared > 0
            THEN CAST(shared AS DOUBLE) / CAST(followers_a + followers_b - shared AS DOUBLE) END AS jaccard
FROM x
