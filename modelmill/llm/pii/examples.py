"""Synthetic labelled sentences for training the span model when no annotated text is available.

Each sentence contains one value: either PII or a non-PII lookalike. In a template, ``#`` is any digit, ``%`` a digit
from 2 to 9, ``&`` a hexadecimal digit, ``?`` a letter, ``$`` the Luhn check digit and ``**`` the IBAN check digits.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    length,
    lit,
    lpad,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from modelmill.functions.draws import DEFAULT_SEED, random_bits
from modelmill.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NEGATIVE_KEYWORDS,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)

N_EXAMPLES = 8_000
WILDCARDS = {
    "#": string.digits,
    "%": "23456789",
    "&": "0123456789abcdef",
    "?": string.ascii_lowercase,
}
DATE_TEMPLATES = "1#/0%/19##, 2#.1#.19##, 19##-0%-1#, %/%/200#"

# Templates that are PII regardless of context.
UNAMBIGUOUS_TEMPLATES = {
    "email": "????.??? [at] ????? [dot] com, ?????(at)??????.org, ????## at ????? dot net, ????? @ ?????.co.uk",
    "ip": "2001:db8:&&&&:&&&:&&&&:&&&&:&&:&&&&, fe80::&&&&:&&&&:&&&&, 2a0#:&&&&::&&, 1##[.]##[.]1##[.]%, %#.#.1#[.]%#",
    "card": "4##############$, 5##############$, 4###.####.####.###$, 5### #### #### ###$, 4###########$, "
    "37## ###### ####$, 6011-####-####-###$",
    "phone": "(%##) %##-####, %##-%##-####, %##.%##.####, +1 (%##) %##-####, 0% ## ## ## ##, "
    "(0%#) ### ####, +%# ### ###",
    "ssn": "%##-##-####, 1##-##-####",
    "iban": "DE** #### #### #### #### ##, FR**#######################, ES** #### #### #### #### ####, "
    "GB**BANK##############",
}
# Templates that are PII only when preceded by a context keyword for their kind.
AMBIGUOUS_TEMPLATES = {
    "card": "################, #### #### #### ####, ####-####-####-####",
    "phone": "%#########, %##-####, %## ### ###, 0%## ######, 0%#/#######",
    "ssn": "#########, ### ## ####",
    "iban": "DE## #### #### #### #### ##, NL##BANK##########",
    "birthdate": DATE_TEMPLATES,
}
NON_PII_TEMPLATES = (
    "1#:%#:%#, 0%:1#:##, 17###########, 16########, 19##-20##, 19## 19## 20## 20##, % ### ###, %#.###.###, %.#######, "
    "978-%-###-#####-#, %#######, ## ## ## ##, %%#.%##.%##.%##, %.#.#.####, AB##CD######, 20##-0%-1# 1#:%#, "
    f"&&&#########&&&&, {DATE_TEMPLATES}"
)
FILLER_WORDS = "and, the, is, see, with, for, und, der, mit, et, pour, avec, con, para, que, it was, noted"
CONNECTORS = " |: | is | no. | at | me on "
ENDINGS = ".| and so on|, which| |\n| for now.|)"
UNITS = " ms| km| EUR| bytes|%|/b|-rc|.5"


def generate_synthetic_examples(
    spark: SparkSession, n_rows: int = N_EXAMPLES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate rows of ``text`` with annotated PII ``spans``, which are empty for negative examples."""
    specs = [
        *(
            (kind, templates, f"{CONTEXT_KEYWORDS[kind]}, {FILLER_WORDS}", ENDINGS)
            for kind, templates in UNAMBIGUOUS_TEMPLATES.items()
        ),
        *(
            (kind, templates, CONTEXT_KEYWORDS[kind], ENDINGS)
            for kind, templates in AMBIGUOUS_TEMPLATES.items()
        ),
        *(
            (
                "",
                templates,
                f"{NEGATIVE_KEYWORDS}, {FILLER_WORDS}",
                f"{ENDINGS}|{UNITS}",
            )
            for templates in AMBIGUOUS_TEMPLATES.values()
        ),
        *(
            ("", NON_PII_TEMPLATES, keywords, f"{ENDINGS}|{UNITS}")
            for keywords in (NEGATIVE_KEYWORDS, FILLER_WORDS)
        ),
        ("", NON_PII_TEMPLATES, FILLER_WORDS, ENDINGS),
        ("", "%##-%##-####, %##-##-####, 1###########$", NEGATIVE_KEYWORDS, ENDINGS),
    ]

    def choose(options: Column, *salts: Column | str) -> Column:
        bits = random_bits("pii example", seed, "id", *map(lit, salts))
        return options[pmod(bits, size(options)).cast("int")]

    def fill_wildcard(char: Column, index: Column) -> Column:
        wildcard_map = create_map(
            *(lit(part) for wildcard in WILDCARDS.items() for part in wildcard)
        )
        return choose(
            split(coalesce(try_element_at(wildcard_map, char), char), ""), index
        )

    spec, value = col("recipe"), col("value")
    luhn_digit = (10 - luhn_remainder(extract_digits(translate(value, "$", "0")))) % 10
    iban_digits = lpad(98 - iban_remainder(translate(value, "*", "0")), 2, "0")
    start = length("before")
    span = struct(
        spec[0].alias("kind"),
        start.alias("start"),
        (start + length(value)).alias("end"),
    )
    return (
        spark.range(n_rows)
        .withColumn(
            "recipe",
            choose(array(*(array(*map(lit, spec)) for spec in specs)), "recipe"),
        )
        .withColumn(
            "value",
            array_join(
                transform(
                    split(choose(split(spec[1], ", "), "shape"), ""), fill_wildcard
                ),
                "",
            ),
        )
        .withColumn("value", replace(value, lit("$"), luhn_digit.cast("string")))
        .withColumn(
            "value",
            when(
                value.contains("**"), replace(value, lit("**"), iban_digits)
            ).otherwise(value),
        )
        .withColumn(
            "before",
            concat(
                choose(split(spec[2], ", "), "cue"),
                choose(lit(CONNECTORS.split("|")), "link"),
            ),
        )
        .select(
            concat("before", value, choose(split(spec[3], r"\|"), "ending")).alias(
                "text"
            ),
            F.filter(array(span), lambda annotation: annotation.kind != "").alias(
                "spans"
            ),
        )
    )
