"""Preparation of tokenized datasets for language model training from an instruction corpus."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, md5

from modelmill.execution import materialize, run_concurrently, repartition_if_small
from modelmill.functions.draws import DEFAULT_SEED
from modelmill.functions.tokens import Vocabulary
from modelmill.operators.chats import ChatFormat
from modelmill.operators.prompts import eval_pairs
from modelmill.operators.splits import train_eval_split
from modelmill.operators.tokens import tokenize_chats, tokenize_texts
from modelmill.sources.parquet import parquet_overwrite

log = logging.getLogger(__name__)

SPLITS = ("train", "eval")


@dataclass(frozen=True)
class TokenProfile:
    """Tokenization settings for one model. Text is tokenized as plain text unless a ``chat`` format is given."""

    name: str
    vocabulary: Vocabulary
    max_length: int | None = None
    chat: ChatFormat | None = None

    def tokenize(self, texts: DataFrame) -> DataFrame:
        if self.chat is None:
            return tokenize_texts(texts, self.vocabulary, self.max_length)
        return tokenize_chats(texts, self.vocabulary, self.max_length, chat=self.chat)


@dataclass(frozen=True)
class TrainingSets:
    """The written datasets and their row counts, keyed by profile name and split, plus the evaluation pairs."""

    tables: dict[tuple[str, str], DataFrame]
    row_counts: dict[tuple[str, str], int]
    eval_pairs: DataFrame

    def combined(self) -> DataFrame:
        """Union all datasets, adding ``profile`` and ``split`` columns."""
        labelled = [
            table.withColumns({"profile": lit(profile), "split": lit(split)})
            for (profile, split), table in self.tables.items()
        ]
        combined = reduce(DataFrame.unionByName, labelled)
        return combined.select(
            "text_md5", "profile", "split", "input_ids", "attention_mask"
        )


def prepare_training_sets(
    corpus: DataFrame,
    profiles: Sequence[TokenProfile],
    folder: str,
    eval_frac: float = 0.1,
    seed: int = DEFAULT_SEED,
    max_samples: int | None = None,
) -> TrainingSets:
    """Overwrite ``eval_pairs`` and each profile's ``<profile>/train`` and ``<profile>/eval`` under ``folder``.

    All profiles share one train/eval split of ``full_text``, so the models trained on them are comparable.
    Each split is filtered before tokenization, which avoids the sort that a partitioned write would need.
    """
    if len({profile.name for profile in profiles}) < len(profiles):
        raise ValueError("Profiles need distinct names")
    texts = train_eval_split(
        corpus.select("full_text"),
        max_samples=max_samples,
        eval_frac=eval_frac,
        seed=seed,
    )
    texts = (materialize(texts) if max_samples else texts).withColumn(
        "text_md5", md5("full_text")
    )
    splits = {split: texts.filter(col("split") == split) for split in SPLITS}

    def write_split(profile: TokenProfile, split: str) -> tuple[DataFrame, int]:
        tokens = profile.tokenize(repartition_if_small(splits[split])).select(
            "text_md5", "input_ids", "attention_mask"
        )
        written = parquet_overwrite(tokens, f"{folder}/{profile.name}/{split}")
        return written, written.count()

    def write_eval_pairs() -> DataFrame:
        pairs = eval_pairs(splits["eval"]).select(
            "text_md5", "prompt", "reference_text"
        )
        return parquet_overwrite(pairs, f"{folder}/eval_pairs")

    writes = {
        (profile.name, split): partial(write_split, profile, split)
        for profile in profiles
        for split in SPLITS
    }
    results = run_concurrently(
        corpus.sparkSession, writes | {"pairs": write_eval_pairs}
    )
    row_counts = {key: results[key][1] for key in writes}
    log.info("Rows per profile and side: %s", row_counts)
    return TrainingSets(
        {key: results[key][0] for key in writes}, row_counts, results["pairs"]
    )
