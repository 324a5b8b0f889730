-- Daily sentiment mix per topic (DuckDB).
-- uses: typed_retweets
SELECT topic, CAST(retweeted_at AS DATE) AS day,
       count(*) FILTER (WHERE sentiment = 1) AS positive,
       count(*) FILTER (WHERE sentiment = 0) AS neutral,
       count(*) FILTER (WHERE sentiment = -1) AS negative,
       count(*) FILTER (WHERE sentiment IS NULL) AS unknown,
       avg(sentiment) AS mean_sentiment
FROM typed_retweets GROUP BY 1, 2
