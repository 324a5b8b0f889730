-- Distinct followers reached per topic and day by each user's first retweet in the topic (DuckDB).
-- uses: typed_retweets
WITH p AS (SELECT DISTINCT follower_id, followee_id FROM follows WHERE follower_id <> followee_id),
f AS (SELECT topic, retweeter_id, CAST(min(retweeted_at) AS DATE) AS day FROM typed_retweets
      WHERE retweeter_id IS NOT NULL AND retweeted_at IS NOT NULL GROUP BY 1, 2)
SELECT f.topic, f.day, count(DISTINCT f.retweeter_id) AS retweeters, count(DISTINCT p.follower_id) AS reach
FROM f LEFT JOIN p ON p.followee_id = f.retweeter_id GROUP BY 1, 2
