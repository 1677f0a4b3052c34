"""The Porter (1980) stemmer, which ROUGE applies before comparing words."""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

# Suffix rules for steps 1a, 2, 3 and 4 of the paper.
PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


@lru_cache(maxsize=1 << 17)
def stem(word: str) -> str:
    """Return the stem of a lowercase word."""
    word = _strip_inflection(_replace_suffix(word, PLURALS, min_measure=0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, DOUBLE_SUFFIXES, min_measure=1)
    word = _replace_suffix(word, DERIVED_SUFFIXES, min_measure=1)
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, FINAL_SUFFIXES, min_measure=2)
    if word.endswith("e") and _measure(word[:-1]) >= 1 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _strip_inflection(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, min_measure=1)
    base = word.removesuffix("ed") if word.endswith("ed") else word.removesuffix("ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")) or _is_short(base):
        return base + "e"
    has_double_consonant = base.endswith(base[-1] * 2) and _consonant_vowel_pattern(
        base
    ).endswith("c")
    return base[:-1] if has_double_consonant and base[-1] not in "lsz" else base


def _replace_suffix(word: str, rules: Mapping[str, str], min_measure: int) -> str:
    """Apply the rule with the longest matching suffix if the remaining stem's measure is at least ``min_measure``."""
    if not word.endswith(tuple(rules)):
        return word
    suffix = max(filter(word.endswith, rules), key=len)
    base = word.removesuffix(suffix)
    return base + rules[suffix] if _measure(base) >= min_measure else word


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel to 'v' and each consonant to 'c'. A 'y' after a consonant counts as a vowel."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    """Check whether the word has measure 1 and ends in consonant-vowel-consonant (last not w, x or y), as in 'hop'."""
    pattern = _consonant_vowel_pattern(word)
    return (
        pattern.count("vc") == 1 and pattern.endswith("cvc") and word[-1] not in "wxy"
    )
