-- Distinct followers of each post's author and retweeters (DuckDB).
-- uses: typed_retweets
WITH p AS (SELECT follower_id, followee_id, max(crawled_at) AS crawled_at FROM follows WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id GROUP BY follower_id, followee_id),
posts AS (SELECT DISTINCT topic, post_id FROM typed_retweets),
sp AS (SELECT topic, post_id, author_id AS spreader FROM typed_retweets WHERE author_id IS NOT NULL
       UNION SELECT topic, post_id, retweeter_id FROM typed_retweets WHERE retweeter_id IS NOT NULL),
ns AS (SELECT topic, post_id, count(*) AS spreaders FROM sp GROUP BY 1, 2),
rc AS (SELECT sp.topic, sp.post_id, count(DISTINCT p.follower_id) AS reach FROM sp JOIN p ON p.followee_id = sp.spreader GROUP BY 1, 2),
pa AS (SELECT topic, post_id, max(author_id) AS author FROM typed_retweets WHERE author_id IS NOT NULL GROUP BY 1, 2),
au AS (SELECT followee_id, count(*) AS n FROM p GROUP BY 1)
SELECT posts.topic, posts.post_id, coalesce(ns.spreaders, 0) AS spreaders, coalesce(au.n, 0) AS author_audience,
       coalesce(rc.reach, 0) AS reach
FROM posts
LEFT JOIN ns ON ns.topic = posts.topic AND ns.post_id = posts.post_id
LEFT JOIN rc ON rc.topic = posts.topic AND rc.post_id = posts.post_id
LEFT JOIN pa ON pa.topic = posts.topic AND pa.post_id = posts.post_id
LEFT JOIN au ON au.followee_id = pa.author
