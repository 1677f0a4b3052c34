"""DuckDB SQL for the queries over the instruction corpus."""

from modelmill.functions.prompts import PREAMBLE, SYSTEM_TEXT

UNICODE_SPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
ASCII_SPACES_PATTERN = r"[\t-\r ]+"
RESPONSE_MARKER_SQL = "'### Response:\n'"


def strip_sql(text: str) -> str:
    """Build an expression that strips leading and trailing Unicode whitespace from ``text``."""
    return rf"regexp_replace({text}, '\A{UNICODE_SPACE_PATTERN}+|{UNICODE_SPACE_PATTERN}+\z', '', 'g')"


def parse_sections_sql(text: str) -> str:
    """Build a select list that extracts ``parsed_instruction`` and ``parsed_input`` from ``text``."""
    body = f"""CASE WHEN contains({text}, 'Below is an instruction') AND contains({text}, '### Instruction:')
                    THEN substr({text}, strpos({text}, '### Instruction:')) ELSE {text} END"""
    instruction_pattern = rf"'(?s)### Instruction:{UNICODE_SPACE_PATTERN}*\n(.*?)(?:\n### Input:|\n### Response:|\z)'"
    input_pattern = (
        rf"'(?s)### Input:{UNICODE_SPACE_PATTERN}*\n(.*?)(?:\n### Response:|\z)'"
    )
    return f"""{strip_sql(f"regexp_extract({body}, {instruction_pattern}, 1)")} AS parsed_instruction,
               {strip_sql(f"regexp_extract({body}, {input_pattern}, 1)")} AS parsed_input"""


def build_prompt_sql(instruction: str, input_text: str) -> str:
    """Build the prompt expression from an instruction and input that are already stripped."""
    return f"""'{PREAMBLE}### Instruction:\n' || {instruction} || '\n\n'
               || CASE WHEN {input_text} = '' THEN '' ELSE '### Input:\n' || {input_text} || '\n\n' END || {RESPONSE_MARKER_SQL}"""


USER_TURN = "parsed_instruction || CASE WHEN parsed_input = '' THEN '' ELSE '\n\n### Input:\n' || parsed_input END"

CHAT_PREFIX = f"'<|endoftext|>{SYSTEM_TEXT}### Instruction:\n' || {USER_TURN}"

PROMPT_FROM_FIELDS = build_prompt_sql(strip_sql("instruction"), strip_sql("input_text"))

TEXTS_SPLIT_AT_MARKER = f"""
SELECT *, md5(full_text) AS text_md5, cut > 0 AS has_marker,
       CASE WHEN cut > 0 THEN left(text, cut - 1) ELSE text END AS head,
       CASE WHEN cut > 0 THEN {strip_sql(f"substr(text, cut + length({RESPONSE_MARKER_SQL}))")} ELSE '' END AS parsed_response
FROM (SELECT *, {strip_sql("full_text")} AS text, strpos(text, {RESPONSE_MARKER_SQL}) AS cut FROM instructions)
"""

PARSED_RECORDS = f"""
SELECT *, {parse_sections_sql("request")} FROM (SELECT *, {strip_sql("head")} AS request FROM ({TEXTS_SPLIT_AT_MARKER}))
"""

FIELD_LENGTHS = """
SELECT field_name, length(text)::INT AS length
FROM instructions UNPIVOT (text FOR field_name IN (instruction, input_text, output_text, full_text))
"""

LENGTH_QUANTILES = f"""
SELECT field_name, pct, length, n_records
FROM (
    SELECT *, row_number() OVER (PARTITION BY field_name ORDER BY length) AS place,
           count(*) OVER (PARTITION BY field_name) AS n_records
    FROM ({FIELD_LENGTHS})
) JOIN (SELECT unnest([50, 95, 99]) AS pct) ON place = (n_records * pct + 99) // 100
"""

LENGTH_HISTOGRAMS = f"""
SELECT field_name, (lengths.length // 50 * 50)::INT AS bin_start, count(*) AS n_records, clip.length AS clip_len
FROM ({FIELD_LENGTHS}) lengths JOIN ({LENGTH_QUANTILES}) clip USING (field_name)
WHERE pct = 99 AND lengths.length <= clip.length
GROUP BY ALL
"""

INSTRUCTION_PROFILE_REPORT = f"""
SELECT * FROM (
    SELECT count(*) AS n_rows,
           (SELECT count(*) FROM (SELECT 1 FROM instructions GROUP BY instruction HAVING count(*) > 1))
               AS n_repeated_instructions,
           coalesce(round_even(10000 * count(*) FILTER (trim(input_text, ' ') = '') / nullif(count(*), 0), 0)
                    / 100, 0) AS empty_input_pct
    FROM instructions
) POSITIONAL JOIN (
    SELECT coalesce(max(length) FILTER (field_name = 'instruction' AND pct = 50), 0) AS instruction_len_median,
           coalesce(max(length) FILTER (field_name = 'output_text' AND pct = 50), 0) AS output_len_median,
           coalesce(max(length) FILTER (field_name = 'full_text' AND pct = 50), 0) AS text_len_median,
           coalesce(max(length) FILTER (field_name = 'output_text' AND pct = 95), 0) AS output_len_p95
    FROM ({LENGTH_QUANTILES})
)
"""

INSTRUCTION_TEXT_LENGTHS = f"""
SELECT md5(full_text) AS text_md5,
       length(instruction)::INT AS instruction_len,
       1 + len(regexp_extract_all(trim(instruction, ' '), '{ASCII_SPACES_PATTERN}'))::INT AS instruction_words,
       length(input_text)::INT AS input_len,
       1 + len(regexp_extract_all(trim(input_text, ' '), '{ASCII_SPACES_PATTERN}'))::INT AS input_words,
       length(output_text)::INT AS output_len,
       1 + len(regexp_extract_all(trim(output_text, ' '), '{ASCII_SPACES_PATTERN}'))::INT AS output_words,
       length(full_text)::INT AS text_len,
       1 + len(regexp_extract_all(trim(full_text, ' '), '{ASCII_SPACES_PATTERN}'))::INT AS text_words,
       trim(input_text, ' ') <> '' AS has_input
FROM instructions
"""

RECORDS_WITH_INPUT = "SELECT instruction, input_text, output_text FROM instructions WHERE trim(input_text, ' ') <> ''"

REPEATED_INSTRUCTIONS = "SELECT instruction, count(*) AS n_records FROM instructions GROUP BY 1 HAVING count(*) > 1"

TOP_INSTRUCTION_WORDS = f"""
SELECT word, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank, count(*) AS n_occurrences
FROM (SELECT unnest(regexp_split_to_array(lower(instruction), '{ASCII_SPACES_PATTERN}')) AS word FROM instructions)
WHERE word <> ''
GROUP BY word
QUALIFY rank <= 25
"""

BUILD_PROMPTS = f"SELECT md5(full_text) AS text_md5, {PROMPT_FROM_FIELDS} AS prompt FROM instructions"

PARSE_TRAINING_TEXTS = f"""
SELECT text_md5, parsed_instruction, parsed_input, parsed_response,
       parsed_instruction = {strip_sql("instruction")} AND parsed_input = {strip_sql("input_text")}
           AND parsed_response = {strip_sql("output_text")} AS matches_fields
FROM ({PARSED_RECORDS})
"""

GENERATION_PROMPTS = f"""
SELECT text_md5, CASE WHEN has_marker THEN head || {RESPONSE_MARKER_SQL} ELSE {PROMPT_FROM_FIELDS} END AS prompt,
       has_marker AS from_text
FROM ({TEXTS_SPLIT_AT_MARKER})
"""

EVALUATION_PAIRS = f"""
SELECT text_md5, head || {RESPONSE_MARKER_SQL} AS prompt, parsed_response AS reference_text
FROM ({TEXTS_SPLIT_AT_MARKER})
WHERE parsed_response <> ''
"""

CHAT_MESSAGES = f"""
WITH parsed AS ({PARSED_RECORDS})
SELECT text_md5, 0 AS turn, 'system' AS role, '{SYSTEM_TEXT}' AS content FROM parsed
UNION ALL SELECT text_md5, 1, 'user', {USER_TURN} FROM parsed
UNION ALL SELECT text_md5, 2, 'assistant', parsed_response FROM parsed WHERE parsed_response <> ''
"""

RENDER_CHATS = f"""
SELECT text_md5,
       {CHAT_PREFIX} || CASE WHEN parsed_response = '' THEN '' ELSE {RESPONSE_MARKER_SQL} || parsed_response || '\n<|EOT|>' END
           AS chat_text
FROM ({PARSED_RECORDS})
"""
