"""Benchmark decontamination: detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Corpus and benchmark are tokenized into words: runs of letters, digits and non-ASCII characters, with A-Z lowercased.
The automaton holds the word n-grams of every benchmark item. It is broadcast, so each text is scanned once per
automaton regardless of the number of items, and the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, regexp_count, xxhash64

from modelmill.arrays import build_list_array
from modelmill.execution import materialize
from modelmill.llm.batches import byte_view, map_texts, whole_text
from modelmill.llm.documents import unused_column_name, with_struct_fields
from modelmill.llm.words import PUNCTUATION_TABLE, Words, split_words

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
N_LEADING_SYMBOLS = 128
SYMBOLS_PER_WORD = 2
FINDINGS_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>, "
    "passages: array<struct<start: long, end: long, first_word: long, n_words: long>>>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-grams cover at least ``percent`` of its words, and at least one word.

    ``window_words`` is the n-gram size; a shorter item is matched whole. ``automaton_words`` limits the benchmark
    words per automaton, which uses about 1.3 kB per word in every worker. A larger benchmark is sharded across several
    automata. The result is the same, but the corpus is materialized and scanned once per shard.
    """

    window_words: int = 13
    percent: int = 5
    automaton_words: int = 250_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the sorted matching ``item_ids``, their ``passages`` and a ``contaminated`` flag.

    ``benchmark`` has an ``item_id`` and the text ``fields``, such as a question and an answer, which are matched
    separately. A passage is a maximal span of matched words; ``start`` and ``end`` are code point offsets into the
    original text.

    Every row is scanned independently and in full, including duplicates and rows with a null id. Null or empty text
    has no words in either input. Benchmark items are deduplicated, and an item with a null id still matches but is
    omitted from ``item_ids``. An empty benchmark matches nothing, and empty input gives empty output. All other
    columns are preserved.
    """
    scanned, findings_col = _scan(docs, benchmark, fields, rule)
    flagged_findings = col(findings_col).withField(
        "contaminated", _is_contaminated(col(findings_col), rule)
    )
    return with_struct_fields(scanned, flagged_findings).drop(findings_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags and return the rest unchanged."""
    scanned, findings_col = _scan(docs, benchmark, fields, rule)
    return scanned.filter(~_is_contaminated(col(findings_col), rule)).drop(findings_col)


class BenchmarkAutomaton:
    """Matcher for benchmark n-grams. Each word is encoded as two symbols to keep the trie small and matches aligned."""

    def __init__(self, items: pa.Table, ngram_size: int) -> None:
        words = split_words(items["text"].combine_chunks(), PUNCTUATION_TABLE)
        self.vocabulary = words.vocabulary
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        encoded = _encode_word_ids(words.codes + 1)
        item_ids_by_ngram = {}
        for item_id, offset, n_words in zip(
            items["item_id"].to_pylist(), words.bounds.tolist(), words.counts.tolist()
        ):
            length = min(n_words, ngram_size)
            for start in (
                range(offset, offset + n_words - length + 1) if n_words else ()
            ):
                ngram = encoded[
                    SYMBOLS_PER_WORD * start : SYMBOLS_PER_WORD * (start + length)
                ]
                item_ids_by_ngram.setdefault(ngram, []).append(item_id)
        for ngram_id, ngram in enumerate(item_ids_by_ngram):
            self.automaton.add_word(ngram, ngram_id)
        self.automaton.make_automaton()
        self.lengths = np.array(
            [len(ngram) // SYMBOLS_PER_WORD for ngram in item_ids_by_ngram], np.int64
        )
        self.item_ids = pa.array(
            list(item_ids_by_ngram.values()), pa.list_(pa.string())
        )

    def scan(
        self, texts: pa.Array, prior_findings: pa.StructArray | None = None
    ) -> pa.StructArray:
        """Return a ``FINDINGS_SCHEMA`` struct per text, merged with ``prior_findings`` from other automata."""
        words = split_words(texts, PUNCTUATION_TABLE)
        word_rows = words.owners
        last_words, ngram_ids = self._occurrences(words, word_rows)
        starts = last_words - self.lengths[ngram_ids] + 1
        lengths = self.lengths[ngram_ids]
        rows, ngram_ids = np.unique([word_rows[last_words], ngram_ids], axis=1)
        item_lists = self.item_ids.take(ngram_ids)
        if prior_findings is not None:
            passages = prior_findings.field("passages")
            offsets = words.bounds[pc.list_parent_indices(passages)]
            starts = np.append(
                starts, offsets + passages.flatten().field("first_word").to_numpy()
            )
            lengths = np.append(lengths, passages.flatten().field("n_words").to_numpy())
            rows = np.append(rows, np.arange(len(texts)))
            item_lists = pa.concat_arrays(
                [item_lists, prior_findings.field("item_ids").cast(item_lists.type)]
            )

        n_bins = len(words.codes) + 1
        coverage = np.cumsum(
            np.bincount(starts, minlength=n_bins)
            - np.bincount(starts + lengths, minlength=n_bins)
        )
        hit_indices = np.flatnonzero(coverage)
        columns = {
            "n_words": words.counts,
            "n_hit": np.bincount(word_rows[hit_indices], minlength=len(texts)),
            "item_ids": _sorted_distinct_per_row(rows, item_lists, len(texts)),
            "passages": _extract_passages(
                texts, words, hit_indices, word_rows[hit_indices]
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), columns)

    def _occurrences(
        self, words: Words, word_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word index and n-gram id of every match, including overlapping matches."""
        vocab_ids = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        # Id 0 appears in no n-gram. It marks out-of-vocabulary words and the separator after each text.
        word_ids = np.insert(vocab_ids[words.codes], words.bounds[1:], 0)
        matches = (
            self.automaton.iter(_encode_word_ids(word_ids)) if len(self.lengths) else ()
        )
        last_symbols, ngram_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        return (
            np.searchsorted(
                np.arange(len(word_rows)) + word_rows, last_symbols // SYMBOLS_PER_WORD
            ),
            ngram_ids,
        )


def _scan(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    rule: ContaminationRule,
) -> tuple[DataFrame, str]:
    """Return ``docs`` with an added ``FINDINGS_SCHEMA`` column, and that column's name."""
    findings_col = unused_column_name(docs, "findings")
    prior_cols = []
    for shard in _shard_benchmark(benchmark, fields, rule.automaton_words):
        broadcast = docs.sparkSession.sparkContext.broadcast(
            BenchmarkAutomaton(shard, rule.window_words)
        )
        findings = map_texts(
            lambda *columns, bc=broadcast: bc.value.scan(*columns),
            FINDINGS_SCHEMA,
            "text",
            *prior_cols,
        )
        # Materialize between scans so that a task never loads more than one automaton.
        docs = (materialize(docs) if prior_cols else docs).withColumn(
            findings_col, findings
        )
        prior_cols = [col(findings_col)]
    return docs, findings_col


def _shard_benchmark(
    benchmark: DataFrame, fields: Sequence[str], max_words: int
) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into as few shards as possible, each limited to about ``max_words`` words."""
    text = explode(array(*map(whole_text, fields))).alias("text")
    items = benchmark.select(col("item_id").cast("string"), text).distinct()
    n_words = items.agg(F.sum(regexp_count("text", lit(WORD)) + 1)).first()[0] or 1
    n_shards = math.ceil(n_words / max_words)
    for shard_id in range(n_shards):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id
        ).toArrow()


def _is_contaminated(findings: Column, rule: ContaminationRule) -> Column:
    return (findings.n_hit > 0) & (
        100 * findings.n_hit >= rule.percent * findings.n_words
    )


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Encode each word id as two symbols from disjoint code point ranges."""
    symbols = np.column_stack(
        [
            1 + word_ids % N_LEADING_SYMBOLS,
            1 + N_LEADING_SYMBOLS + word_ids // N_LEADING_SYMBOLS,
        ]
    )
    return symbols.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _sorted_distinct_per_row(
    rows: np.ndarray, lists: pa.ListArray, n_rows: int
) -> pa.ListArray:
    """Group ``lists`` by row index and return the sorted, distinct, non-null values for each row."""
    pairs = pa.table(
        {"row": rows[pc.list_parent_indices(lists)], "value": lists.flatten()}
    ).drop_null()
    pairs = pairs.group_by(["row", "value"], use_threads=False).aggregate([])
    pairs = pairs.sort_by([("row", "ascending"), ("value", "ascending")])
    return build_list_array(
        np.bincount(pairs["row"].to_numpy(), minlength=n_rows),
        pairs["value"].combine_chunks(),
    )


def _extract_passages(
    texts: pa.Array, words: Words, hit_indices: np.ndarray, hit_rows: np.ndarray
) -> pa.ListArray:
    """Return each text's contiguous spans of matched words, with byte offsets converted to code point offsets."""
    is_start = (np.diff(hit_indices, prepend=-2) > 1) | (
        np.diff(hit_rows, prepend=-1) > 0
    )
    first_words = hit_indices[is_start]
    last_words = hit_indices[np.roll(is_start, -1)]
    rows = hit_rows[is_start]
    data, text_offsets = byte_view(texts)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    start, end, text_start = (
        offsets - np.searchsorted(continuation_bytes, offsets)
        for offsets in (
            words.starts[first_words],
            words.ends[last_words],
            text_offsets[rows],
        )
    )
    fields = [
        start - text_start,
        end - text_start,
        first_words - words.bounds[rows],
        last_words - first_words + 1,
    ]
    passages = pa.StructArray.from_arrays(
        fields, ["start", "end", "first_word", "n_words"]
    )
    return build_list_array(np.bincount(rows, minlength=len(texts)), passages)
