"""DuckDB SQL for the queries over serving prompts and completions."""

from modelmill.plans.instructions_sql import (
    CHAT_PREFIX,
    GENERATION_PROMPTS,
    RESPONSE_MARKER_SQL,
    UNICODE_SPACE_PATTERN,
    build_prompt_sql,
    parse_sections_sql,
    strip_sql,
)


def trim_completions_sql(query: str) -> str:
    """Wrap ``query`` to truncate its ``completion`` column at each stop sequence."""
    for stop in ("'\n\n###'", "'\n### Instruction'", "'\n### Input'"):
        truncated = rf"regexp_replace(split_part(completion, {stop}, 1), '{UNICODE_SPACE_PATTERN}+\z', '')"
        query = f"SELECT * REPLACE (if(contains(completion, {stop}), {truncated}, completion) AS completion) FROM ({query})"
    return query


def is_refusal_sql(text: str, extra_pattern: str) -> str:
    """Build a predicate that tests whether ``text`` matches a common refusal pattern or ``extra_pattern``."""
    pattern = (
        r"i[''’]?m sorry|(i cannot|i can[''’]t|as an ai)([^\pL\pN_]|\z)|outside of my area|programming-related"
        f"|only answer questions related to computer science|{extra_pattern}"
    )
    return f"regexp_matches(lower(coalesce({text}, '')), '{pattern}')"


IS_REFUSAL = is_refusal_sql("prediction", "do not have specific advice")

PARSED_CALLS = f"""
SELECT * REPLACE (if(is_bare, {strip_sql("text")}, parsed_instruction) AS parsed_instruction)
FROM (
    SELECT *, {parse_sections_sql("text")}, NOT contains(text, '### Instruction:') AS is_bare
    FROM (SELECT call_id, coalesce(prompt, '') AS text FROM generations)
)
"""

PARSE_SERVING_PROMPTS = (
    f"SELECT call_id, parsed_instruction, parsed_input, is_bare FROM ({PARSED_CALLS})"
)

NORMALIZE_PROMPTS = rf"""
SELECT call_id,
       CASE WHEN was_complete
            THEN regexp_replace(split_part(text, '### Response:', 1), '\A{UNICODE_SPACE_PATTERN}+', '') || {RESPONSE_MARKER_SQL}
            ELSE {build_prompt_sql("parsed_instruction", "parsed_input")} END AS normalized_prompt,
       was_complete
FROM (SELECT *, NOT is_bare AND contains(text, '### Response:') AS was_complete FROM ({PARSED_CALLS}))
"""

TRIM_COMPLETIONS = f"""
SELECT call_id, completion, completion IS DISTINCT FROM prediction AS was_cut
FROM ({trim_completions_sql("SELECT call_id, prediction, prediction AS completion FROM generations")})
"""

FLAG_REFUSALS = f"""
SELECT call_id, {IS_REFUSAL} AS is_refusal, {is_refusal_sql("prediction", "unable to provide advice")} AS needs_retry
FROM generations
"""

GENERATION_STATS = f"""
SELECT model_name, count(*) AS n_samples, avg({IS_REFUSAL}::INT) AS refusal_rate,
       avg(length(coalesce(prediction, ''))) AS avg_gen_chars
FROM generations
GROUP BY model_name
"""

GENERATE_COMPLETIONS = trim_completions_sql(
    f"SELECT text_md5, prompt, right(prompt, 80) AS completion FROM ({GENERATION_PROMPTS})"
)

ECHOED_ATTEMPTS = f"""
SELECT call_id, 'plain' AS mode, 1 AS attempts, right(normalized_prompt, 80) AS completion
FROM ({NORMALIZE_PROMPTS})
UNION ALL SELECT call_id, 'chat', 2, right({CHAT_PREFIX} || '### Response:', 80) FROM ({PARSED_CALLS})
"""

GENERATE_WITH_REFUSAL_RETRY = f"""
SELECT *
FROM (
    SELECT *, {is_refusal_sql("completion", "unable to provide advice")} AS still_refused
    FROM ({trim_completions_sql(ECHOED_ATTEMPTS)})
)
QUALIFY attempts = if(first(still_refused) OVER (PARTITION BY call_id ORDER BY attempts), 2, 1)
"""

CHRF_BY_MODEL = rf"""
WITH texts AS (
    SELECT call_id, model_name, unnest([true, false]) AS is_predicted,
           unnest([coalesce(prediction, ''), coalesce(reference_text, '')]) AS text
    FROM generations
),
split AS (
    SELECT *, list_filter(regexp_split_to_array(text, '{UNICODE_SPACE_PATTERN}+'), lambda w: w <> '') AS words FROM texts
),
sequences AS (
    SELECT *, 'char' AS unit, 6 AS orders, regexp_extract_all(array_to_string(words, ''), '(?s).') AS symbols
    FROM split
    UNION ALL
    SELECT *, 'word', 2, flatten(list_transform(words, lambda w: CASE
               WHEN regexp_matches(w, '.[[:punct:]]\z') THEN [w[:-2], w[-1]]
               WHEN regexp_matches(w, '\A[[:punct:]].') THEN [w[1], w[2:]]
               ELSE [w] END))
    FROM split
),
places AS (
    SELECT *, list(symbol) OVER (
               PARTITION BY call_id, is_predicted, unit ORDER BY place ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING
           ) AS ahead
    FROM (
        SELECT call_id, model_name, is_predicted, unit, orders, unnest(symbols) AS symbol,
               generate_subscripts(symbols, 1) AS place
        FROM sequences
    )
),
grams AS (
    SELECT call_id, model_name, unit, n, ahead[:n] AS gram, count(*) FILTER (is_predicted) AS p,
           count(*) FILTER (NOT is_predicted) AS r
    FROM (SELECT *, unnest(generate_series(1, least(orders, len(ahead)))) AS n FROM places)
    GROUP BY ALL
),
per_row AS (
    SELECT call_id, model_name, unit, n, if(sum(r) > 0, sum(p), 0) AS predicted, sum(r) AS wanted,
           sum(least(p, r)) AS matched
    FROM grams GROUP BY ALL
),
per_model AS (
    SELECT model_name, avg(p) AS p, avg(r) AS r
    FROM (
        SELECT model_name, sum(matched) / sum(predicted) AS p, sum(matched) / sum(wanted) AS r
        FROM per_row GROUP BY model_name, unit, n HAVING sum(predicted) > 0 AND sum(wanted) > 0
    )
    GROUP BY model_name
)
SELECT model_name, count(*) AS n_samples, coalesce(max(500 * p * r / nullif(4 * p + r, 0)), 0) AS chrf
FROM generations LEFT JOIN per_model USING (model_name)
GROUP BY model_name
"""
