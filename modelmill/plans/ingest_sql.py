"""DuckDB SQL for the ingest and audit queries."""

RATINGS = "SELECT user_id, movie_id, rating::DOUBLE AS rating, rated_at FROM ratings"

VALID_FEED = """
SELECT DISTINCT feed_id, user_id, movie_id, rating, rated_at FROM rating_feed
WHERE user_id IS NOT NULL AND rated_at IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0
  AND movie_id IN (SELECT movie_id FROM movies)
"""

LATEST_RATINGS = f"""
SELECT *, bool_or(feed_id IS NULL) OVER (PARTITION BY user_id, movie_id) AS was_stored
FROM (({RATINGS}) UNION ALL BY NAME ({VALID_FEED}))
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, feed_id DESC NULLS LAST) = 1
"""

INGEST_MOVIE_RATINGS = (
    f"SELECT r.*, title, genres FROM ({RATINGS}) r LEFT JOIN movies USING (movie_id)"
)

INGEST_INSTRUCTIONS = (
    "SELECT instruction, input_text, output_text, full_text FROM instructions"
)

INGEST_SPELLS = "SELECT * FROM spells"

EXPORT_SNAPSHOT_TO_CSV = INGEST_INSTRUCTIONS

DESCRIBE_CATALOG = """
SELECT table_name, column_name, ordinal_position::INT AS column_position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('movies', 'ratings', 'instructions', 'spells')
"""

AUDIT_RATING_RULES = """
SELECT rule_name, n_violations, n_rows FROM (
    SELECT count(*) AS n_rows,
           count(*) - count(user_id) AS user_id_not_null,
           count(*) - count(movie_id) AS movie_id_not_null,
           count(*) - count(rating) AS rating_not_null,
           count(*) - count(rated_at) AS rated_at_not_null,
           count(*) FILTER (isnan(rating) OR rating < 0.5 OR rating > 5.0) AS rating_range
    FROM rating_feed
) UNPIVOT (n_violations FOR rule_name IN
    (user_id_not_null, movie_id_not_null, rating_not_null, rated_at_not_null, rating_range))
"""

AUDIT_RATING_KEYS = """
SELECT user_id, movie_id,
       CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'null_key' ELSE 'repeated_key' END AS problem,
       count(*) AS n_rows, count(DISTINCT feed_id) AS n_messages
FROM rating_feed
GROUP BY user_id, movie_id
HAVING user_id IS NULL OR movie_id IS NULL OR count(*) > 1
"""

AUDIT_ORPHAN_RATINGS = """
SELECT feed_id, user_id, movie_id, count(*) AS n_rows
FROM rating_feed ANTI JOIN movies USING (movie_id)
WHERE movie_id IS NOT NULL
GROUP BY ALL
"""

MERGE_RATING_FEED = f"""
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN feed_id IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS outcome
FROM ({LATEST_RATINGS})
"""
