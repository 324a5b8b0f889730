-- Followers and followings per user from the cleaned follow graph (DuckDB).
WITH p AS (SELECT follower_id, followee_id, max(crawled_at) AS crawled_at FROM follows WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id GROUP BY follower_id, followee_id),
o AS (SELECT follower_id AS user_id, count(*) AS following, max(crawled_at) AS last_crawled_at FROM p GROUP BY 1),
i AS (SELECT followee_id AS user_id, count(*) AS followers FROM p GROUP BY 1)
SELECT coalesce(i.user_id, o.user_id) AS user_id, coalesce(i.followers, 0) AS followers, coalesce(o.following, 0) AS following,
       timezone('UTC', o.last_crawled_at) AS last_crawled_at
FROM i FULL JOIN o ON i.user_id = o.user_id
