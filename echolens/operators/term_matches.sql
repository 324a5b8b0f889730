-- Campaigns whose search terms each post text contains (DuckDB).
WITH posts AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(rt_status_id, '[+-]?[0-9]+') THEN TRY_CAST(rt_status_id AS BIGINT) END AS post_id,
         rt_status_text AS text
  FROM landed_records
),
runs AS (SELECT DISTINCT post_id, text, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word FROM posts WHERE post_id IS NOT NULL),
terms AS (SELECT campaign_id, topic, unnest(terms) AS term, unnest(range(len(terms))) AS term_pos FROM campaigns),
words AS (SELECT DISTINCT campaign_id, topic, term_pos, term, unnest(string_split(term, ' ')) AS word FROM terms),
nw AS (SELECT campaign_id, topic, term_pos, term, count(DISTINCT word) AS n_words FROM words WHERE word <> '' GROUP BY 1, 2, 3, 4),
hits AS (
  SELECT r.post_id, r.text, w.campaign_id, w.topic, w.term_pos, w.term, count(DISTINCT w.word) AS found
  FROM runs r JOIN words w ON r.word = w.word WHERE w.word <> '' GROUP BY 1, 2, 3, 4, 5, 6
),
m AS (
  SELECT DISTINCT h.post_id, h.topic, h.term_pos, h.term FROM hits h
  JOIN nw ON nw.campaign_id = h.campaign_id AND nw.topic = h.topic AND nw.term_pos = h.term_pos AND nw.term = h.term
  WHERE h.found = nw.n_words
)
SELECT post_id, topic, list(term ORDER BY term_pos, term) AS matched_terms FROM m GROUP BY 1, 2
