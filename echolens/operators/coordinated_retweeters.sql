-- Pairs of users who retweet at least three posts within ten minutes of each other (DuckDB).
-- uses: typed_retweets
WITH r AS (SELECT DISTINCT retweeter_id AS u, post_id, retweeted_at AS t FROM typed_retweets
           WHERE retweeter_id IS NOT NULL AND post_id IS NOT NULL AND retweeted_at IS NOT NULL),
n AS (SELECT u, count(DISTINCT post_id) AS n FROM r GROUP BY 1),
c AS (SELECT a.u AS user_a, b.u AS user_b, count(DISTINCT a.post_id) AS posts
      FROM r a JOIN r b ON a.post_id = b.post_id AND a.u < b.u AND abs(epoch_us(a.t) - epoch_us(b.t)) <= 600000000
      GROUP BY 1, 2 HAVING count(DISTINCT a.post_id) >= 3)
SELECT user_a, user_b, posts, posts / least(x.n, y.n) AS share
FROM c JOIN n x ON x.u = user_a JOIN n y ON y.u = user_b
