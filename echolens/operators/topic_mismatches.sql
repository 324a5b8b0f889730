-- Share of retweets whose text holds no term of their topic's campaign (DuckDB).
-- uses: typed_retweets
WITH runs AS (SELECT DISTINCT topic, status_id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word FROM typed_retweets WHERE text IS NOT NULL),
terms AS (SELECT campaign_id, topic, unnest(terms) AS term, unnest(range(len(terms))) AS term_pos FROM campaigns),
words AS (SELECT DISTINCT campaign_id, topic, term_pos, term, unnest(string_split(term, ' ')) AS word FROM terms),
nw AS (SELECT campaign_id, topic, term_pos, term, count(DISTINCT word) AS n_words FROM words WHERE word <> '' GROUP BY 1, 2, 3, 4),
hits AS (
  SELECT r.topic, r.status_id, w.campaign_id, w.term_pos, w.term, count(DISTINCT w.word) AS found
  FROM runs r JOIN words w ON r.word = w.word AND r.topic = w.topic WHERE w.word <> '' GROUP BY 1, 2, 3, 4, 5
),
ok AS (
  SELECT DISTINCT h.topic, h.status_id FROM hits h
  JOIN nw ON nw.campaign_id = h.campaign_id AND nw.term_pos = h.term_pos AND nw.term = h.term
  WHERE h.found = nw.n_words
),
f AS (
  SELECT t.topic, ok.status_id IS NOT NULL AS matched FROM typed_retweets t
  LEFT JOIN ok ON ok.topic = t.topic AND ok.status_id = t.status_id
)
SELECT topic, count(*) AS retweets, count(*) FILTER (WHERE NOT matched) AS mismatches,
       CAST(count(*) FILTER (WHERE NOT matched) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mismatch_share
FROM f GROUP BY topic
