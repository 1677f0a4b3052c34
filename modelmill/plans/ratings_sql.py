"""DuckDB SQL for the rating profiles and splits."""

RATINGS_PROFILE_REPORT = """
WITH per_user AS (SELECT count(*) AS n FROM ratings GROUP BY user_id)
SELECT count(DISTINCT user_id) AS n_users, (SELECT count(*) FROM movies) AS n_movies, count(*) AS n_ratings,
       coalesce(100 * count(*) / nullif(count(DISTINCT user_id) * (SELECT count(*) FROM movies), 0), 0)
           AS density_pct,
       coalesce(count(*) / nullif(count(DISTINCT user_id), 0), 0) AS ratings_per_user,
       min(rating::DOUBLE) AS min_rating, max(rating::DOUBLE) AS max_rating, avg(rating::DOUBLE) AS avg_rating,
       coalesce(stddev_samp(rating::DOUBLE), 0) AS std_rating,
       (SELECT min(n) FROM per_user) AS min_user_ratings, (SELECT max(n) FROM per_user) AS max_user_ratings
FROM ratings
"""

RATING_DISTRIBUTION = (
    "SELECT rating::DOUBLE AS rating, count(*) AS n_ratings FROM ratings GROUP BY 1"
)

USER_ACTIVITY_BUCKETS = """
SELECT CASE WHEN n > 200 THEN '200+' ELSE n::VARCHAR END AS activity_bucket, count(*) AS n_users
FROM (SELECT count(*) AS n FROM ratings GROUP BY user_id)
GROUP BY 1
"""

TOP_MOVIES = """
SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS rank, title,
       count(*) AS n_ratings, avg(rating::DOUBLE) AS avg_rating
FROM ratings JOIN movies USING (movie_id)
GROUP BY movie_id, title
QUALIFY rank <= 10
"""

TOP_GENRES = """
SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank, count(*) AS n_mentions
FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies)
GROUP BY genre
QUALIFY rank <= 12
"""

RATINGS_TIME_SPLIT = """
SELECT user_id, movie_id, rating::DOUBLE AS rating, rated_at,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id)
                 <= greatest(4 * count(*) OVER (PARTITION BY user_id) // 5, 1)
            THEN 'train' ELSE 'test' END AS split
FROM ratings
"""

USER_MOVIE_SETS = f"""
SELECT user_id,
       list(movie_id ORDER BY movie_id) FILTER (split = 'train') AS seen_movies,
       coalesce(list(movie_id ORDER BY movie_id) FILTER (split = 'test'), []) AS relevant_movies,
       count(*) FILTER (split = 'test') AS n_relevant
FROM ({RATINGS_TIME_SPLIT})
GROUP BY user_id
"""

REQUESTED_USER_HISTORY = """
SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS n_seen
FROM ratings SEMI JOIN rec_requests USING (user_id)
"""
