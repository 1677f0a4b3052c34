"""Generate candidate PII spans and extract their format and context features.

Every pattern runs in linear time: quantifiers are possessive or bounded, and a lookbehind prevents a failed match
from being retried at each of its characters.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    conv,
    flatten,
    forall,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from modelmill.llm.spans import compute_once, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birthdate")
CONTEXT_CHARACTERS = 32

# Keywords that signal each PII kind, and keywords that signal a non-PII number, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "email, e-mail, mail, contact, write to, kontakt, courriel, correo",
    "ip": "ip, address, host, client, server, login from, adresse, dirección",
    "card": "card, visa, mastercard, amex, credit, kreditkarte, carte, tarjeta",
    "phone": "phone, tel, call, mobile, fax, whatsapp, telefon, handy, téléphone, portable, teléfono, móvil",
    "ssn": "ssn, social security, taxpayer, seguro social",
    "iban": "iban, account, transfer to, konto, compte, cuenta",
    "birthdate": "born, birth, birthday, dob, geboren, geburtsdatum, naissance, née le, né le, nacimiento",
}
NEGATIVE_KEYWORDS = (
    "order, invoice, isbn, version, build, serial, tracking, ticket, item, part, total, page, timestamp, published, "
    "updated, bestellung, rechnung, commande, facture, pedido, factura"
)


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum (0 if valid). Every second digit from the right is doubled and its digits summed."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return when(
            index % 2 == 1, translate(digit, "123456789", "246813579")
        ).otherwise(digit)

    weighted = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(
        weighted, lit(0), lambda acc, digit: (acc + F.ascii(digit) - ord("0")) % 10
    )


def iban_remainder(value: Column) -> Column:
    """Return the IBAN mod-97 checksum (1 if valid), with letters mapped to the numbers 10 to 35."""
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?$"),
    )


def _is_card(value: Column) -> Column:
    return length(extract_digits(value)).between(14, 19) & (
        luhn_remainder(extract_digits(value)) == 0
    )


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from a pattern's leftmost non-overlapping matches in texts that pass the ``hint`` prefilter.

    A generator with a ``proof`` validator is rule-based: matches that pass are marked certain, and the rest are
    dropped. Candidates from the other generators may overlap and are classified by the model.
    """

    kind: str
    hint: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


PREFILTER_PATTERNS = {
    "digit": "[0-9]",
    "at_sign": "@",
    "spelled": r"[ \[({](?:(?i:dot)[ \])}]|(?i:at)[\])}]|@ )",
}
_MAILBOX = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_HEX = "[0-9A-Fa-f]"
_AT, _DOT = (
    rf"(?i: ?[\[({{]{word}[\])}}] ?| {word} |{sign})"
    for word, sign in (("at", " @ "), ("dot", r"\."))
)
_YEAR = "(?:19|20)[0-9]{2}"


def _with_digit_boundaries(pattern: str) -> str:
    return f"(?<![0-9])(?:{pattern})(?![0-9])"


GENERATORS = (
    CandidateGenerator(
        "email",
        "at_sign",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}++(?:\.{_LABEL}++)++",
        isnotnull,
    ),
    CandidateGenerator("ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", "digit", "[0-9](?:[ -]?[0-9]){13,}+", _is_card),
    CandidateGenerator("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        "spelled",
        f"(?<!{_MAILBOX}){_MAILBOX}++{_AT}{_LABEL}++(?:{_DOT}{_LABEL}{{2,}}+){{1,8}}+",
    ),
    CandidateGenerator(
        "ip", "digit", f"(?<![0-9A-Za-z:])(?:{_HEX}{{0,4}}+:){{2,7}}+{_HEX}{{1,4}}+"
    ),
    CandidateGenerator(
        "ip",
        "digit",
        _with_digit_boundaries(r"[0-9]{1,3}(?:(?:\[\.\]|\.)[0-9]{1,3}){3}"),
    ),
    CandidateGenerator(
        "card",
        "digit",
        _with_digit_boundaries("[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4,6}){2,3}"),
    ),
    CandidateGenerator(
        "phone",
        "digit",
        _with_digit_boundaries("[+(]{0,2}[0-9](?:[ ()./-]{0,2}[0-9]){6,14}"),
    ),
    CandidateGenerator(
        "phone",
        "digit",
        _with_digit_boundaries(
            r"(?:\+1 ?)?\(?[0-9]{3}[ ).-]{1,2}[0-9]{3}[ .-][0-9]{4}"
        ),
    ),
    CandidateGenerator(
        "ssn", "digit", _with_digit_boundaries("[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}")
    ),
    CandidateGenerator(
        "iban",
        "digit",
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?",
    ),
    CandidateGenerator(
        "birthdate",
        "digit",
        _with_digit_boundaries(
            f"(?:[0-9]{{1,2}}[./-]){{2}}{_YEAR}|{_YEAR}(?:-[0-9]{{2}}){{2}}"
        ),
    ),
)


def find_candidates(text: Column) -> Column:
    """Return all candidate spans in a text, each with ``kind``, ``start``, ``end``, ``certain`` and ``features``."""
    prefilters = [
        text.rlike(pattern).alias(name) for name, pattern in PREFILTER_PATTERNS.items()
    ]
    matches = compute_once(
        struct(text.alias("text"), *prefilters),
        lambda inputs: array(
            *(_find_matches(inputs.text, inputs[gen.hint], gen) for gen in GENERATORS)
        ),
    )
    return flatten(transform(F.filter(matches, isnotnull), _with_offsets))


def _find_matches(
    text: Column, passes_prefilter: Column, generator: CandidateGenerator
) -> Column:
    """Return a generator's matches and the gaps around them, or null if nothing matches."""

    def with_gaps(values: Column) -> Column:
        valid_flags = (
            transform(values, lambda value: generator.proof(value))
            if generator.proof
            else lit(None)
        )
        fields = [
            lit(generator.kind).alias("kind"),
            values.alias("values"),
            split(text, generator.pattern).alias("gaps"),
            valid_flags.cast("array<boolean>").alias("proofs"),
        ]
        return when(size(values) > 0, struct(*fields))

    return when(
        passes_prefilter,
        compute_once(regexp_extract_all(text, lit(generator.pattern), 0), with_gaps),
    )


def _with_offsets(found: Column) -> Column:
    """Compute candidate offsets from cumulative gap and match lengths, since Spark does not return match positions."""
    values, gaps = found["values"], found.gaps
    ends = prefix_scan(
        transform(values, lambda value, i: length(gaps[i]) + length(value)),
        operator.add,
    )

    def build_candidate(end: Column, i: Column) -> Column:
        match_context = struct(
            found.kind.alias("kind"),
            values[i].alias("value"),
            right(gaps[i], lit(CONTEXT_CHARACTERS)).alias("before"),
            left(gaps[i + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
        )
        fields = [
            found.kind.alias("kind"),
            (end - length(values[i])).alias("start"),
            end.alias("end"),
            isnotnull(found.proofs).alias("certain"),
            when(
                isnull(found.proofs), compute_once(match_context, _build_features)
            ).alias("features"),
        ]
        return when(coalesce(found.proofs[i], lit(True)), struct(*fields))

    return F.filter(transform(ends, build_candidate), isnotnull)


def _build_features(seen: Column) -> Column:
    kind = seen.kind
    value = seen.value
    before = seen.before
    after = seen.after
    digits = extract_digits(value)
    checksum_valid = when(kind == "card", luhn_remainder(digits) == 0).when(
        kind == "iban", iban_remainder(value) == 1
    )
    has_keyword = coalesce(
        *(
            when(kind == name, before.rlike(_keyword_pattern(keywords)))
            for name, keywords in CONTEXT_KEYWORDS.items()
        )
    )
    format_features = [
        *(kind == name for name in KINDS),
        length(digits),
        regexp_count(value, lit("[A-Za-z0-9]+")),
        length(regexp_extract(value, "[0-9]+", 0)),
        F.ascii(digits),
        coalesce(checksum_valid, lit(False)),
        *(
            value.rlike(pattern)
            for pattern in (r"[\[({+]", r"\.", "-", " ", "::|[A-Fa-f]", "(?i) dot ")
        ),
        value.rlike(
            "[0-9]{3}[ ).-]+[0-9]{3}[ .-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"
        ),
        value.rlike(f"^{_YEAR}[ ./-]|[ ./-]{_YEAR}$"),
    ]
    context_features = [
        has_keyword,
        before.rlike(_keyword_pattern(NEGATIVE_KEYWORDS)),
        before.rlike("[$€£] ?$")
        | after.rlike(r"^ ?(?:[$€£%](?![$%])|(?:ms|km|kg|EUR|USD|bytes)\b)"),
        before.rlike(r"[\p{L}_/]-?$") | after.rlike(r"^-?[\p{L}_/]"),
        before.rlike("[0-9][.,:-]$") | after.rlike("^[.,:-][0-9]"),
        before.rlike("[0-9] $") | after.rlike("^ [0-9]"),
    ]
    return array(
        *(feature.cast("double") for feature in format_features + context_features)
    )


def _keyword_pattern(keywords: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{keywords.replace(', ', '|')})(?!\p{{L}})"
