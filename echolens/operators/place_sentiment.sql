-- Sentiment mix per topic and author place (DuckDB).
-- uses: typed_retweets, author_places
WITH j AS (
  SELECT t.topic, t.sentiment, coalesce(p.place, 'unknown') AS place
  FROM typed_retweets t LEFT JOIN author_places p ON t.topic = p.topic AND t.author_id IS NOT DISTINCT FROM p.author_id
)
SELECT topic, place,
       count(*) FILTER (WHERE sentiment = 1) AS positive,
       count(*) FILTER (WHERE sentiment = 0) AS neutral,
       count(*) FILTER (WHERE sentiment = -1) AS negative,
       count(*) FILTER (WHERE sentiment IS NULL) AS unknown,
       CAST(sum(sentiment) AS DOUBLE) / count(sentiment) AS mean_sentiment
FROM j GROUP BY 1, 2
