"""Run a job or a built-in query from the command line. DATA is a directory of tables, or catalog:<database>."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.tokens import Vocabulary
from modelmill.jobs import classifiers, ingest, profiles, recommender, training_sets
from modelmill.operators.chats import DEFAULT_CHAT
from modelmill.plans import spells
from modelmill.plans.index import QUERIES
from modelmill.session import build_session
from modelmill.sources.csv import parquet_to_csv
from modelmill.sources.jdbc import KeyRanges, jdbc_scan
from modelmill.sources.parquet import parquet_overwrite, parquet_scan
from modelmill.sources.tables import load_table
from modelmill.streaming.files import read_file_stream
from modelmill.streaming.upserts import upsert_rating_stream


def query(spark: SparkSession, name: str, data: str, output: str = "") -> DataFrame:
    """Run a built-in query on the tables in a directory, and optionally write the result as Parquet."""
    if name not in QUERIES:
        raise SystemExit(f"There is no query {name!r}; 'list' shows them all")
    result = QUERIES[name](spark, data)
    return parquet_overwrite(result, output) if output else result


def ingest_table(
    spark: SparkSession,
    url: str,
    table: str,
    folder: str,
    database: str,
    options_file: str = "",
    range_column: str = "",
    ranges: int = 16,
    as_double: str = "",
) -> DataFrame:
    """Snapshot a database table and register it. Credentials are read from a JSON file of JDBC options."""
    options = json.loads(Path(options_file).read_text()) if options_file else {}
    source = jdbc_scan(
        spark,
        url,
        table,
        KeyRanges(range_column, ranges) if range_column else None,
        **options,
    )
    casts = {name: "double" for name in as_double.split(",") if name}
    return ingest.ingest_table(
        ingest.Snapshot(source, folder, table.rpartition(".")[2], casts), database
    )


def export_csv(
    spark: SparkSession,
    source: str,
    destination: str,
    recursive: bool = False,
    sep: str = ",",
    encoding: str = "utf-8",
) -> None:
    """Convert a Parquet file or directory to a directory of CSV files."""
    parquet_to_csv(spark, source, destination, recursive, sep, encoding)


def load_csv(spark: SparkSession, movies: str, ratings: str, folder: str) -> DataFrame:
    """Load movie and rating CSV files, and show how many lines were quarantined."""
    return (
        ingest.load_rating_files(spark, movies, ratings, folder)["quarantine"]
        .groupBy("verdict")
        .sum("n_lines")
    )


def merge_feed(spark: SparkSession, data: str, folder: str) -> DataFrame:
    """Upsert the feed into the ratings table and write the result."""
    tables = (
        load_table(spark, data, name) for name in ("ratings", "rating_feed", "movies")
    )
    return ingest.merge_feed(*tables, folder)["ratings"].groupBy("outcome").count()


def follow_feed(
    spark: SparkSession, data: str, incoming: str, folder: str, interval: str = ""
) -> None:
    """Stream and upsert incoming feed files. Without a trigger interval such as '1 minute', stop when caught up."""
    ratings = load_table(spark, data, "ratings")
    movies = load_table(spark, data, "movies")
    feed = read_file_stream(spark, incoming, "rating_feed")
    upsert_rating_stream(feed, ratings, movies, folder, interval).awaitTermination()


def profile_ratings(spark: SparkSession, data: str, folder: str) -> DataFrame:
    """Profile the rating matrix and write the results."""
    ratings = load_table(spark, data, "ratings")
    movies = load_table(spark, data, "movies")
    return profiles.profile_ratings(ratings, movies, folder)["summary"]


def profile_instructions(spark: SparkSession, data: str, folder: str) -> DataFrame:
    """Profile the instruction corpus and write the results."""
    return profiles.profile_instructions(
        load_table(spark, data, "instructions"), folder
    )["summary"]


def train_recommender(spark: SparkSession, data: str, folder: str) -> DataFrame:
    """Fit, evaluate and publish a recommender."""
    return recommender.train_and_publish(
        load_table(spark, data, "ratings"), load_table(spark, data, "movies"), folder
    )


def recommend(
    spark: SparkSession,
    data: str,
    folder: str,
    output: str,
    n: int = 10,
    users: str = "",
) -> DataFrame:
    """Write the published recommender's top N unrated movies, for all users or those in a Parquet table."""
    ratings = load_table(spark, data, "ratings")
    movies = load_table(spark, data, "movies")
    model = recommender.load_published_model(spark, folder)
    users_df = parquet_scan(spark, users) if users else None
    return recommender.store_recommendations(
        model, ratings, movies, output, n, users_df
    )


def compare_classifiers(spark: SparkSession, data: str, folder: str) -> DataFrame:
    """Train and evaluate the six spell classifiers, and log their runs."""
    samples = load_table(spark, data, "spell_samples")
    real_df = spells.spell_label_features(spark, data)
    return classifiers.compare_classifiers(samples, real_df, spells.FEATURES, folder)


def promote_classifier(spark: SparkSession, folder: str) -> None:
    """Promote the best logged classifier run to Production."""
    print(classifiers.promote_best(spark, folder))


def prepare_tokens(
    spark: SparkSession,
    data: str,
    folder: str,
    chat: bool = False,
    length: int = 0,
    samples: int = 0,
) -> None:
    """Write tokenized train and eval sets. A length of 0 disables padding; 0 samples keeps every record."""
    name, chat_format = ("chat", DEFAULT_CHAT) if chat else ("plain", None)
    profile = training_sets.TokenProfile(
        name, Vocabulary.byte_bpe_50k(), length, chat_format
    )
    training_sets.prepare_training_sets(
        load_table(spark, data, "instructions"), [profile], folder, max_samples=samples
    )


COMMANDS = (
    query,
    ingest_table,
    export_csv,
    load_csv,
    merge_feed,
    follow_feed,
    profile_ratings,
    profile_instructions,
    train_recommender,
    recommend,
    compare_classifiers,
    promote_classifier,
    prepare_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="modelmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_arguments(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )

    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    if command is None:
        print("\n".join(f"{name}: {func.__doc__}" for name, func in QUERIES.items()))
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("modelmill").setLevel(logging.INFO)
    result = command(build_session(), **args)
    if result is not None:
        result.show()


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add the command's required parameters as positional arguments and the rest as options."""
    parser.set_defaults(command=command)
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.default is False:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option, type=type(parameter.default), default=parameter.default
            )
