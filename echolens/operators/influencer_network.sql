-- Retweets each way and shared retweeters between a topic's top influencers (DuckDB).
-- uses: top_influencers, retweet_edges
WITH inf AS (SELECT topic, author_id FROM top_influencers),
e AS (SELECT e.topic, e.author_id, e.retweeter_id, e.retweets FROM retweet_edges e JOIN inf i ON e.topic = i.topic AND e.author_id = i.author_id),
aud AS (SELECT topic, author_id, count(*) AS n FROM e GROUP BY 1, 2),
sh AS (SELECT a.topic, a.author_id AS author_a, b.author_id AS author_b, count(*) AS shared
       FROM e a JOIN e b ON a.topic = b.topic AND a.retweeter_id = b.retweeter_id AND a.author_id < b.author_id GROUP BY 1, 2, 3),
bt AS (SELECT e.* FROM e JOIN inf i ON e.topic = i.topic AND e.retweeter_id = i.author_id),
pr AS (SELECT a.topic, a.author_id AS author_a, b.author_id AS author_b FROM inf a JOIN inf b ON a.topic = b.topic AND a.author_id < b.author_id),
x AS (
  SELECT pr.topic, pr.author_a, pr.author_b, coalesce(ab.retweets, 0) AS a_to_b, coalesce(ba.retweets, 0) AS b_to_a,
         coalesce(sh.shared, 0) AS shared_retweeters, coalesce(na.n, 0) + coalesce(nb.n, 0) - coalesce(sh.shared, 0) AS u
  FROM pr
  LEFT JOIN bt ab ON ab.topic = pr.topic AND ab.retweeter_id = pr.author_a AND ab.author_id = pr.author_b
  LEFT JOIN bt ba ON ba.topic = pr.topic AND ba.retweeter_id = pr.author_b AND ba.author_id = pr.author_a
  LEFT JOIN sh ON sh.topic = pr.topic AND sh.author_a = pr.author_a AND sh.author_b = pr.author_b
  LEFT JOIN aud na ON na.topic = pr.topic AND na.author_id = pr.author_a
  LEFT JOIN aud nb ON nb.topic = pr.topic AND nb.author_id = pr.author_b
)
SELECT topic, author_a, author_b, a_to_b, b_to_a, shared_retweeters,
       CASE WHEN u > 0 THEN CAST(shared_retweeters AS DOUBLE) / CAST(u AS DOUBLE) END AS jaccard
FROM x WHERE a_to_b > 0 OR b_to_a > 0 OR shared_retweeters > 0
