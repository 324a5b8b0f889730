-- Landed label against the lexicon label per topic (DuckDB).
-- uses: typed_retweets, post_sentiment
SELECT t.topic, t.sentiment AS old_label, p.label AS new_label, count(*) AS retweets
FROM typed_retweets t LEFT JOIN post_sentiment p ON t.text IS NOT DISTINCT FROM p.text
GROUP BY 1, 2, 3
