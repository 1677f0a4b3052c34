"""Test options and invariants of the prompt, chat and response operators. All texts and chat turns are synthetic."""

import pytest

from modelmill.functions.text import WHITE_SPACE
from modelmill.operators import chats, completions, prompts
from tests.awkward_tables import COMPLETIONS, TEXTS
from tests.support import collect_column, rows

RESPONSE_CASES = {
    '["a", "b"]': "a",
    '[{"text": "é", "b": [1, null], "a": true}]': '{"text":"é","b":[1,null],"a":true}',
    '[["a"]]': '["a"]',
    '{"predictions": ["b"], "text": "ignored"}': "b",
    '{"predictions": ' * 200 + '{"output": " deep\\n"}' + "}" * 200: " deep\n",
    '{"predictions": null, "text": "ignored"}': "null",
    '{"predictions": []}': "[]",
    '{"text": "last", "output": "c", "generated_text": ""}': "c",
    '{"generated_text": {}, "output": 0.0, "text": 7}': "7",
    '{ "output": false }': '{"output":false}',
    ' "\\u0414\\ud83d\\ude42" ': "Д🙂",
    '"half \\ud83d"': "half \N{REPLACEMENT CHARACTER}",
    "null": "null",
    '["a"] trailing': None,
    "['a']": None,
    "[NaN]": None,
    '["raw\nbreak"]': None,
    '{"predictions": ["torn"]': None,
    "": None,
    None: None,
}


def make_text_df(table, column_name, values):
    return table(f"id int, {column_name} string", *enumerate(values))


def test_white_space_matches_unicode_property():
    separators = "\x1c\x1d\x1e\x1f"
    assert set(WHITE_SPACE) == {
        char
        for char in map(chr, range(0x10000))
        if char.isspace() and char not in separators
    }


def test_build_and_parse_prompts_round_trip(table):
    records = table(
        "instruction string, input_text string",
        (" Add\n\nup ", "1\n2"),
        ("Say hi", "\t"),
        ("Go", None),
    )
    parsed = prompts.parse_prompts(prompts.build_prompts(records))
    assert rows(parsed, "parsed_instruction", "parsed_input") == [
        ("Add\n\nup", "1\n2"),
        ("Go", ""),
        ("Say hi", ""),
    ]


def test_preamble_and_response_header_are_configurable(table):
    result = prompts.build_prompts(
        table("instruction string, input_text string", ("q", "x")), "Hi. ", False
    )
    assert result.first().prompt == "Hi. ### Instruction:\nq\n\n### Input:\nx\n\n"


def test_bare_text_is_parsed_as_instruction_only_when_enabled(table):
    bare_prompts = make_text_df(table, "prompt", [" hello "])
    assert prompts.parse_prompts(bare_prompts).first().parsed_instruction == ""
    assert (
        prompts.parse_prompts(bare_prompts, bare_as_instruction=True)
        .first()
        .parsed_instruction
        == "hello"
    )


def test_normalization_preserves_well_formed_prompt(table):
    well_formed = "### Instruction:\nq\n\n### Response:\n"
    normalized = collect_column(
        prompts.normalize_prompts(make_text_df(table, "prompt", [well_formed, *TEXTS])),
        "normalized_prompt",
    )
    assert normalized[0] == well_formed and all(
        text.endswith("### Response:\n") for text in normalized
    )


def test_trim_completions_is_idempotent(table):
    trimmed = completions.trim_completions(
        make_text_df(table, "prediction", COMPLETIONS)
    )
    assert collect_column(trimmed, "completion")[:4] == ["ok", "ok ", "a", ""]
    assert collect_column(
        completions.trim_completions(trimmed, "completion"), "completion"
    ) == collect_column(trimmed, "completion")


def test_chat_format_applies_custom_affixes_and_skips_unknown_roles(table):
    turns = [("user", "a"), ("tool", "skipped"), ("bot", None)]
    chat = table("messages array<struct<role:string,content:string>>", (turns,))
    chat_format = chats.ChatFormat(
        "<s>",
        role_affixes={"user": ("[", "]"), "bot": ("(", ")")},
        generation_suffix="(",
    )
    assert (
        chats.render_chats(chat, chat_format, add_generation_prompt=True)
        .first()
        .chat_text
        == "<s>[a]()("
    )


def test_unknown_prompt_mode_raises(table):
    with pytest.raises(ValueError, match="Modes"):
        chats.build_inference_inputs(make_text_df(table, "prompt", ["a"]), ["shouted"])


def test_parse_responses_handles_valid_and_malformed_bodies(table):
    parsed = completions.parse_responses(
        make_text_df(table, "response_body", RESPONSE_CASES)
    )
    assert collect_column(parsed, "response_text") == list(RESPONSE_CASES.values())
