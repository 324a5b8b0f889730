-- Distinct retweets, posts, authors and retweeters for all subtotals by topic, day, place and mood (DuckDB).
-- uses: typed_retweets, author_places
WITH l AS (
  SELECT t.topic, CAST(t.retweeted_at AS DATE) AS day, coalesce(p.place, 'unknown') AS place,
         CASE t.sentiment WHEN 1 THEN 'positive' WHEN 0 THEN 'neutral' WHEN -1 THEN 'negative' ELSE 'unlabelled' END AS mood,
         t.status_id, t.post_id, t.author_id, t.retweeter_id
  FROM typed_retweets t LEFT JOIN author_places p ON t.topic = p.topic AND t.author_id = p.author_id
  WHERE t.retweeted_at IS NOT NULL
)
SELECT topic, day, place, mood, count(DISTINCT status_id) AS retweets, count(DISTINCT post_id) AS posts,
       count(DISTINCT author_id) AS authors, count(DISTINCT retweeter_id) AS retweeters
FROM l GROUP BY CUBE (topic, day, place, mood)
