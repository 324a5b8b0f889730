-- Lexicon polarity, hits and label of each distinct post text (DuckDB).
-- uses: clean_post_text
WITH tk AS (SELECT text, regexp_extract_all(lower(cleaned), '[a-z0-9]+(?:''[a-z]+)?') AS toks FROM clean_post_text WHERE text IS NOT NULL),
ex AS (SELECT text, toks, unnest(range(1, len(toks) + 1)) AS i FROM tk),
lx AS (SELECT word, min(milli) AS milli FROM lexicon WHERE word IS NOT NULL AND milli IS NOT NULL GROUP BY word),
hits AS (
  SELECT ex.text, lx.milli, CASE WHEN ex.i > 1 THEN ex.toks[ex.i - 1] END AS p1, CASE WHEN ex.i > 2 THEN ex.toks[ex.i - 2] END AS p2
  FROM ex JOIN lx ON lx.word = ex.toks[ex.i]
),
w AS (
  SELECT text, milli, coalesce(p1 IN ('very', 'really', 'extremely'), false) AS intens, p1, p2 FROM hits
),
n AS (
  SELECT text, milli, intens,
         CASE WHEN intens THEN coalesce(p2 IN ('no', 'not', 'never') OR p2 LIKE '%n''t', false)
              ELSE coalesce(p1 IN ('no', 'not', 'never') OR p1 LIKE '%n''t', false) END AS neg
  FROM w
),
u AS (
  SELECT text, greatest(least(CAST(milli AS BIGINT) * CASE WHEN intens AND neg THEN -3 WHEN intens THEN 6 WHEN neg THEN -2 ELSE 4 END, 4000), -4000) AS units
  FROM n
),
agg AS (SELECT text, sum(units) AS total, count(*) AS hits FROM u GROUP BY text)
SELECT c.text,
       CASE WHEN c.text IS NULL THEN NULL WHEN coalesce(a.hits, 0) = 0 THEN 0.0
            ELSE CAST(a.total AS DOUBLE) / (CAST(a.hits AS DOUBLE) * 4000.0) END AS polarity,
       CASE WHEN c.text IS NULL THEN NULL ELSE CAST(coalesce(a.hits, 0) AS INTEGER) END AS hits,
       CASE WHEN c.text IS NULL THEN NULL ELSE CAST(sign(coalesce(a.total, 0)) AS INTEGER) END AS label
FROM clean_post_text c LEFT JOIN agg a ON c.text = a.text
