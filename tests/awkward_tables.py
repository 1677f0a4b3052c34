"""Small edge-case versions of the standard tables, covering nulls, ties, duplicates and malformed text.

All records, prompts, responses and corrupt values are synthetic test data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import cycle, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelmill.sources.tables import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")
LARGE_ID = 2**40
NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
MIDNIGHT = datetime(2025, 1, 2)

TEXTS = [
    "Below is an instruction to follow.\n\n### Instruction:\nName a tree.\n\n### Response:\nOak.",
    "Below is an instruction to follow.\n\n### Instruction:\nName a tree.\n\n### Response:\nOak.",
    "### Instruction:\n Sum up \n\n### Input:\nДом 家 🙂\n\n### Response:\n A home.\n### Response:\nAgain ",
    f"{NBSP}\n### Instruction:{WIDE_SPACE}\n\nPadded{NBSP}\n### Input: \n\t\n### Response:\nyes{WIDE_SPACE}",
    "Below is an instruction\n### Input:\nearly\n### Instruction:\nlate\n### Response:\nout of order",
    "### Input:\nearly\n### Instruction:\nno preamble",
    "### Instruction:\r\nWindows\r\n\r\n### Response:\r\nlines",
    "### Instruction: inline ### Response: too",
    "### Instruction:\nCut short\n\n### Response:\n \n",
    "### Instruction:\n\n### Response:\nNo task",
    "### Response:\nOnly an answer",
    "### Instruction:\nI cannot decide, can you?",
    "I'm sorry to ask",
    'A "quoted", bare \\ request $1',
    "### Instruction:\n" + "long text " * 1500 + "\n### Response:\n" + "é" * 300,
    "",
    "   ",
    "\n",
]
COMPLETIONS = [
    "ok \n\n### x",
    "ok ",
    f"a{NBSP}\n### Input b\n### Instruction c\n\n### d",
    "\n\n###",
    "I’M SORRY, no.",
    "Im sorry",
    "as an aide, I cant",
    "As an AI",
    "i cannoté but I can't_",
    "I can’t.",
    "We do not have specific advice.",
    "Unable to provide advice",
    "(hi) 'tis ... a, . running runs!",
    "Дом 家 🙂 " * 40,
    "",
    None,
]
ANSWERS = [
    "ok, (hi) runner's running.",
    "Дом 🙂",
    "",
    None,
    " ",
    "I can not. Sorry!",
    "a",
]
RESPONSE_BODIES = [
    '["ok then"]',
    '{"predictions": {"predictions": ["I cannot run"]}}',
    '{"generated_text": "", "output": "a"}',
    '{"code": 503, "message": "busy"}',
    '{"predictions": ["torn"',
    "<html>",
    None,
    '"plain"',
]
FIELDS = [
    "Name a tree.",
    "name a TREE.",
    "",
    " ",
    "\n",
    f" a{NBSP}b  c\t",
    "\na b\n",
    "Name a tree.",
]
VECTORS = [
    [1.0] * 16,
    [1.0] * 16,
    [0.0] * 16,
    [0.5, -1.0] * 8,
    [-0.25] * 16,
    [i / 8 for i in range(16)],
]
MOVIE_IDS = [1, 2, 3, 4, 5, LARGE_ID, 99]
SCORES = [0.5, 0.5, 0.9, 0.1, 0.0, -0.0, 1.0, NAN, None, 0.25, 0.5]
METRICS = [0.5, None, NAN, 0.5, 0.9, 0.0, None]

ROWS_BY_TABLE = {
    "movies": [
        (1, 'Comma, "quote" and \\', "Drama|drama|Drama"),
        (2, "Line\nbreak\r\nand\rreturn", None),
        (3, "", ""),
        (4, "NULL", "Comedy|"),
        (5, " Twin ", " Drama|Ужасы"),
        (LARGE_ID, " Twin ", "Comedy"),
        (7, "#Never rated", "🙂|～"),
    ],
    "ratings": [
        (
            user,
            movie,
            Decimal(5 + (7 * user + 13 * movie) % 46) / 10,
            1_600_000_000 - movie % 3 * 40_000_000,
        )
        for user, count in [
            (1, 7),
            (2, 1),
            (3, 2),
            (4, 5),
            (LARGE_ID, 6),
            (-6, 3),
            (8, 4),
        ]
        for movie in MOVIE_IDS[-count:]
    ],
    "rating_feed": [
        (*row, MIDNIGHT)
        for row in [
            (1, 1, 3, 4.0, 1_600_000_000),
            (1, 1, 3, 4.0, 1_600_000_000),
            (2, 1, 3, 2.25, 1_600_000_000),
            (3, 1, 1, 5.0, 5),
            (4, 50, LARGE_ID, 0.5, 86_399),
            (5, 50, LARGE_ID, 1.0, 86_400),
            (6, None, 1, 3.0, 1),
            (7, 1, None, 3.0, 1),
            (8, None, None, None, None),
            (9, 2, 2, NAN, 1),
            (10, 2, 404, 5.5, 1),
            (11, None, 404, 3.0, 1),
            (12, 2, 404, 3.0, 1),
            (12, 2, 404, 3.0, 1),
            (13, 2, 2, 3.0, -1),
            (14, 3, 2, 3.0, 2**62),
            (15, 3, 3, -INF, 1),
            (16, 3, 4, 3.0, None),
        ]
    ],
    "user_factors": list(zip([1, 3, 4, LARGE_ID, -6, 77], VECTORS)),
    "movie_factors": list(zip([LARGE_ID, 2, 3, 99, 5, 1], VECTORS)),
    "rec_requests": [
        (*row, MIDNIGHT)
        for row in [
            (1, 1, 2),
            (1, 1, 2),
            (2, 1, None),
            (3, None, 5),
            (4, 404, 5),
            (5, 4, 3),
            (6, 1, 0),
            (7, 1, -3),
        ]
        + [(8, LARGE_ID, 2**31 - 1)]
    ],
    "instructions": list(
        zip(cycle(FIELDS), cycle(FIELDS[2:7]), cycle(["Oak.", "", '\\"\r,']), TEXTS)
    )
    * 2,
    "generations": [
        (i, f"model-{i % 3}", MIDNIGHT + timedelta(hours=i, microseconds=-1), *texts)
        for i, *texts in zip(
            range(57),
            cycle([*TEXTS, None]),
            cycle(ANSWERS),
            cycle(COMPLETIONS),
            cycle(RESPONSE_BODIES),
        )
    ]
    + [
        (100, "no-answers", MIDNIGHT, "hi", None, "x", '["x"]'),
        (101, "down", MIDNIGHT, "hi", "x", None, ""),
    ],
    "spells": [
        (i, "", None, cost, name, None, "", None, damage)
        for i, (name, cost, damage) in enumerate(
            [
                ("Молния", 1, 6),
                (f"{NBSP}Молния\n", -1, 250),
                ("молния", 4, 6),
                ("Moлния", None, 6),
                (None, 2, None),
            ]
        )
    ],
    "spell_samples": [
        (LARGE_ID - i, cost, damage, label)
        for i, ((cost, damage), label) in enumerate(
            zip(
                product(
                    [1.0, 1.0, 2.0, 3.0, 900.0, NAN, None], [5.0, 6.0, 6.0, 7.0, INF]
                ),
                cycle([0, 1, None, 0]),
            )
        )
    ],
    "score_log": [
        (i, f"model-{i % 2}", MIDNIGHT + timedelta(hours=i), *score_fields)
        for i, *score_fields in zip(
            range(70), cycle([0, 1, 1, None, 0]), cycle([1, 0, None]), cycle(SCORES)
        )
    ]
    + [
        (100, "one-class", MIDNIGHT, 0, 0, 0.3),
        (101, "unconfirmed", MIDNIGHT, None, 1, None),
    ],
    "model_runs": [
        (
            f"run-{i}",
            f"study-{i % 2}",
            name,
            model_type,
            status,
            MIDNIGHT + timedelta(i % 3),
            f1,
            0.99,
            None,
            NAN,
        )
        for i, name, model_type, status, f1 in zip(
            range(30),
            cycle(["first", None, ""]),
            cycle(["svm", "", None, "tree"]),
            cycle(["FINISHED"] * 3 + ["FAILED", "finished"]),
            cycle(METRICS),
        )
    ]
    + [
        ("a", "fallback", "a", None, "FINISHED", MIDNIGHT, NAN, None, 0.9, None),
        ("b", "fallback", "b", None, "FINISHED", MIDNIGHT, None, 0.2, None, None),
        ("c", "fallback", "c", None, "KILLED", MIDNIGHT, 1.0, None, None, None),
        ("d", "unmeasured", "d", None, "FINISHED", MIDNIGHT, None, NAN, None, 0.5),
    ],
}


def write(tables: Mapping[str, Sequence[tuple]], output_dir: Path) -> str:
    """Write every standard table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(output_dir), name)
        )
    return str(output_dir)
