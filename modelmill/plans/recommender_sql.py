"""DuckDB SQL for queries over stored factors. Scores all user-movie pairs, so it only suits small tables."""

from modelmill.plans.ratings_sql import RATINGS_TIME_SPLIT

SCORE = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"

ALL_SCORES = (
    f"SELECT user_id, movie_id, {SCORE} AS score FROM user_factors u, movie_factors m"
)

RANK = "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT"

TIME_SPLIT_CTES = f"""
split AS ({RATINGS_TIME_SPLIT}),
train AS (SELECT * FROM split WHERE split = 'train'),
test AS (SELECT * FROM split WHERE split = 'test'),
test_users AS (SELECT user_id, count(*) AS n_relevant FROM test GROUP BY user_id)
"""

FACTOR_CANDIDATES = f"SELECT * FROM ({ALL_SCORES}) JOIN test_users USING (user_id) QUALIFY {RANK} <= 100"

POPULAR_CANDIDATES = """
SELECT * FROM test_users, (
    SELECT movie_id, count(*) AS score FROM train GROUP BY movie_id ORDER BY score DESC, movie_id LIMIT 100
)
"""

HITS_CTE = """
hits AS (
    SELECT user_id, rank, movie_id, score, test.split IS NOT NULL AS is_hit, n_relevant,
           count(test.split) OVER (PARTITION BY user_id ORDER BY rank)::INT AS hits_so_far,
           CASE WHEN is_hit THEN hits_so_far / rank END AS precision_at_rank
    FROM listed LEFT JOIN test USING (user_id, movie_id)
)
"""

CANDIDATE_HITS_CTES = f"""
listed AS (
    SELECT *, {RANK} AS rank FROM candidates ANTI JOIN train USING (user_id, movie_id) QUALIFY rank <= 10
),
{HITS_CTE}
"""

RANKING_METRICS_SQL = """
ks AS (SELECT unnest([5, 10]) AS k),
per_user AS (
    SELECT k, user_id, n_relevant, count(precision_at_rank) AS n_hits, sum(precision_at_rank) AS precisions
    FROM hits JOIN ks ON rank <= k GROUP BY ALL
)
SELECT k, count(user_id) AS n_users, avg(n_hits / k) AS precision_at_k, avg(n_hits / n_relevant) AS recall_at_k,
       avg((n_hits > 0)::INT) AS hit_rate, avg(precisions / n_hits) AS map_at_k,
       avg(coalesce(precisions, 0) / least(k, n_relevant)) FILTER (user_id IS NOT NULL) AS map_standard,
       coalesce((SELECT count(DISTINCT movie_id) FROM hits WHERE rank <= k)
                / nullif((SELECT count(*) FROM movies), 0), 0) AS coverage
FROM ks LEFT JOIN per_user USING (k)
GROUP BY k
"""

TOP_RECOMMENDATIONS = f"SELECT user_id, {RANK} AS rank, movie_id, score FROM ({ALL_SCORES}) QUALIFY rank <= 10"

ANSWER_RECOMMENDATION_REQUESTS = f"""
WITH requests AS (SELECT DISTINCT request_id, user_id, coalesce(k, 10) AS k FROM rec_requests),
ranked AS (SELECT *, {RANK} AS rank FROM ({ALL_SCORES}) SEMI JOIN requests USING (user_id))
SELECT request_id, coalesce(rank, 0) AS rank, requests.user_id, movie_id, score
FROM requests LEFT JOIN ranked ON ranked.user_id = requests.user_id AND rank <= k
"""

RECOMMEND_UNSEEN_MOVIES = f"""
SELECT user_id, rank, movie_id, score, title, genres
FROM (
    SELECT *, {RANK} AS rank FROM ({ALL_SCORES}) ANTI JOIN ratings USING (user_id, movie_id) QUALIFY rank <= 10
) JOIN movies USING (movie_id)
"""

RECOMMEND_UNSEEN_FOR_REQUESTED_USERS = f"""
SELECT *, (SELECT count(*) FROM ratings WHERE ratings.user_id = lists.user_id) AS n_seen
FROM ({RECOMMEND_UNSEEN_MOVIES}) lists SEMI JOIN rec_requests USING (user_id)
"""

RATING_ERROR_METRICS = f"""
WITH {TIME_SPLIT_CTES},
errors AS (
    SELECT rating, {SCORE} - rating AS error
    FROM test JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
)
SELECT (SELECT count(*) FROM test) AS n_test, count(*) AS n_predictions, sqrt(avg(error * error)) AS rmse,
       avg(abs(error)) AS mae, 1 - avg(error * error) / nullif(var_pop(rating), 0) AS r2
FROM errors
"""

RANKED_HITS = f"""
WITH {TIME_SPLIT_CTES}, candidates AS ({FACTOR_CANDIDATES}), {CANDIDATE_HITS_CTES} SELECT * FROM hits
"""

RANKING_REPORT = f"""
WITH {TIME_SPLIT_CTES}, candidates AS ({FACTOR_CANDIDATES}), {CANDIDATE_HITS_CTES}, {RANKING_METRICS_SQL}
"""

POPULARITY_BASELINE_REPORT = f"""
WITH {TIME_SPLIT_CTES}, candidates AS ({POPULAR_CANDIDATES}), {CANDIDATE_HITS_CTES}, {RANKING_METRICS_SQL}
"""

SERVED_RANKING_REPORT = f"""
WITH {TIME_SPLIT_CTES},
listed AS (
    SELECT DISTINCT user_id, rank, movie_id, score, n_relevant
    FROM ({ANSWER_RECOMMENDATION_REQUESTS}) JOIN test_users USING (user_id)
    WHERE rank BETWEEN 1 AND 10
),
{HITS_CTE}, {RANKING_METRICS_SQL}
"""
