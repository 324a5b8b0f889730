-- Where each retweeted author's followers live (DuckDB).
-- uses: typed_retweets, author_profile_upsert
WITH names AS (SELECT alias, min(place) AS place FROM places WHERE alias IS NOT NULL AND place IS NOT NULL GROUP BY alias),
aud AS (SELECT place, max(audience) AS audience FROM places GROUP BY 1),
home AS (
  SELECT u.author_id AS user_id, min(n.place) AS place
  FROM author_profile_upsert u
  JOIN names n ON n.alias = lower(regexp_replace(string_split(u.location, ',')[-1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AND n.alias <> ''
  GROUP BY 1
),
p AS (
  SELECT DISTINCT follower_id, followee_id FROM follows
  WHERE follower_id <> followee_id AND followee_id IN (SELECT author_id FROM typed_retweets WHERE author_id IS NOT NULL)
),
g AS (
  SELECT p.followee_id AS author_id, coalesce(home.place, 'unknown') AS place, count(*) AS followers
  FROM p LEFT JOIN home ON p.follower_id = home.user_id GROUP BY 1, 2
)
SELECT g.author_id, g.place, g.followers, g.followers / sum(g.followers) OVER (PARTITION BY g.author_id) AS share,
       CASE WHEN g.place <> 'unknown' AND aud.audience <> 0 THEN g.followers / CAST(aud.audience AS DOUBLE) END AS penetration
FROM g LEFT JOIN aud ON g.place = aud.place
