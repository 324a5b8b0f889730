-- Landed sentiment around each hashtag per topic, tags in at least ten retweets (DuckDB).
-- uses: typed_retweets
WITH e AS (SELECT topic, sentiment, unnest(list_distinct(regexp_extract_all(lower(text), '(^|[ \t\n\x0B\f\r])#([a-z0-9_]+)', 2))) AS hashtag FROM typed_retweets)
SELECT topic, hashtag, count(*) AS retweets,
       count(*) FILTER (WHERE sentiment = 1) AS positive,
       count(*) FILTER (WHERE sentiment = -1) AS negative,
       CAST(sum(sentiment) AS DOUBLE) / count(sentiment) AS mean_sentiment
FROM e GROUP BY 1, 2 HAVING count(*) >= 10
