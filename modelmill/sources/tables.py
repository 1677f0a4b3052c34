"""Load the standard tables from ``<name>.parquet`` in a data directory, or from a ``catalog:<name>`` database."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelmill.operators.columns import conform_columns

CATALOG_PREFIX = "catalog:"
SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating decimal(2,1), rated_at bigint",
    "rating_feed": (
        "feed_id bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint, "
        "received_at timestamp_ntz"
    ),
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "rec_requests": "request_id bigint, user_id bigint, k int, requested_at timestamp_ntz",
    "instructions": "instruction string, input_text string, output_text string, full_text string",
    "generations": (
        "call_id bigint, model_name string, called_at timestamp_ntz, prompt string, reference_text string, "
        "prediction string, response_body string"
    ),
    "spells": (
        "spell_id bigint, description string, image_url string, mana_cost int, spell_name string, "
        "sound_url string, animation_url string, play_effect_url string, damage int"
    ),
    "spell_samples": "sample_id bigint, mana_cost double, damage double, label int",
    "score_log": (
        "entry_id bigint, model_name string, scored_at timestamp_ntz, label int, prediction int, score double"
    ),
    "model_runs": (
        "run_id string, experiment string, run_name string, classifier string, status string, "
        "started_at timestamp_ntz, test_f1 double, test_roc_auc double, accuracy_real double, "
        "holdout_f1 double"
    ),
    "pretrained_lm": "token_id bigint, input_vector array<float>, output_vector array<float>, bias float",
}
# Alternative column names accepted in source tables.
COLUMN_ALIASES = {
    "user_id": ["userId"],
    "movie_id": ["movieId"],
    "rated_at": ["timestamp"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its stored schema, then apply :func:`conform_table`."""
    if data_dir.startswith(CATALOG_PREFIX):
        return conform_table(
            spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"), name
        )
    return conform_table(spark.read.parquet(table_path(data_dir, name)), name)


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Conform ``df`` to a standard table's declared schema, normalizing column order, case, aliases and types.

    Missing columns raise an error. Decimal columns stored as floating point are cast to double to avoid rounding.
    """
    target_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    if df.dtypes == list(target_types.items()):
        return df
    renamed = conform_columns(
        df, {column: COLUMN_ALIASES.get(column, []) for column in target_types}
    )
    return renamed.select(
        [
            _cast_column(column, dtype, target_types[column]).alias(column)
            for column, dtype in renamed.dtypes
        ]
    )


def _cast_column(column: str, source_type: str, target_type: str) -> Column:
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        # A plain cast would use the session time zone, but table timestamps are in UTC.
        return expr(
            f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
        )
    return col(column).cast(
        "double"
        if target_type.startswith("decimal") and source_type in ("float", "double")
        else target_type
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``rows``. Using Arrow produces a local relation that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
