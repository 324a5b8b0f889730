-- Authors and retweeters shared between campaign topics (DuckDB).
-- uses: typed_retweets
WITH a AS (SELECT DISTINCT author_id AS u, topic FROM typed_retweets WHERE author_id IS NOT NULL AND topic IS NOT NULL),
r AS (SELECT DISTINCT retweeter_id AS u, topic FROM typed_retweets WHERE retweeter_id IS NOT NULL AND topic IS NOT NULL),
ap AS (SELECT x.topic AS topic_a, y.topic AS topic_b, count(*) AS shared_authors FROM a x JOIN a y ON x.u = y.u AND x.topic < y.topic GROUP BY 1, 2),
rp AS (SELECT x.topic AS topic_a, y.topic AS topic_b, count(*) AS shared_retweeters FROM r x JOIN r y ON x.u = y.u AND x.topic < y.topic GROUP BY 1, 2)
SELECT coalesce(ap.topic_a, rp.topic_a) AS topic_a, coalesce(ap.topic_b, rp.topic_b) AS topic_b,
       coalesce(ap.shared_authors, 0) AS shared_authors, coalesce(rp.shared_retweeters, 0) AS shared_retweeters
FROM ap FULL JOIN rp ON ap.topic_a = rp.topic_a AND ap.topic_b = rp.topic_b
