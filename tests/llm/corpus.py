"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from functools import cache

from tokenizers import Tokenizer

DOC_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "  two  words ",
    "Ünïcödé ÉCOLE straße ΣΟΦΟΣ. İi 日本語の文章 \U0001f600 é \u0301x \ufb01",
    "no break  space\u3000 wide  line\x85 next ▁ piece ▁▁  a",
    "<s> a</s> <unk> <|endoftext|> <|ENDOFTEXT|>x<|startoftext|>, y.<|endoftext|>",
    "it's I'LL we've 'd x.'s a,.b 0 10 0.0 2024, 100,000 \x00 nul\x1c\x1f",
    "lines\r\nand\n\n\nmore \n lines \r \ttabs\t \n",
    "\ufeffmarked",
]


def make_edge_case_rows() -> list[tuple[int, str | None]]:
    """Return the edge-case texts, a very long text and one without spaces, with sparse positive and negative IDs."""
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 12_000), "x" * 20_000]
    return [((index - 3) * 2**33, text) for index, text in enumerate(texts)]


def word(rng: random.Random) -> str:
    return "".join(
        rng.choices(
            ["ta", "re", "on", "mi", "é", "sch", "lu", "ing", "ko", "ba", "ñe", "st"],
            k=4,
        )
    )


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    words = [
        rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.25 else word(rng)
        for _ in range(n_words)
    ]
    return " ".join(
        token + rng.choices(["", ",", "."], [20, 1, 2])[0] for token in words
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = word(rng)
    return " ".join(words)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids
