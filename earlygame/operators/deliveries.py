"""Parse, validate and upsert late-arriving and corrected match results delivered as CSV text."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earlygame.functions.columns import any_of
from earlygame.functions.csv_text import parse_strict, split_fields, unquote
from earlygame.sources.logs import SCHEMAS
from earlygame.sources.storage import checkpointed

RESULT_VALUES = ("start_time", "duration", "game_mode", "radiant_win")
RESULT_COLUMNS = ("match_id", *RESULT_VALUES)


def split_match_files(match_files: DataFrame) -> DataFrame:
    """Return each non-empty data line with its header's field count and column positions.

    The header is parsed once per file. The lines are then repartitioned so that a very large file
    is not validated by a single task.
    """
    header = F.transform(split_fields(F.col("lines")[0]), lambda field: unquote(field))
    positions = F.array(
        *(F.array_position("header", name) - 1 for name in RESULT_COLUMNS)
    )
    return (
        match_files.withColumn("lines", F.split("content", r"\r?\n"))
        .withColumn("header", header)
        .withColumn("width", F.array_size("header"))
        .withColumn("positions", positions.cast("array<int>"))
        .select("file_id", "received_at", "width", "positions", F.posexplode("lines"))
        .where("pos > 0 AND col != ''")
        .withColumns({"line_no": F.col("pos") + 1, "text": F.col("col")})
        .drop("pos", "col")
        .repartition("file_id", "line_no")
    )


def validate_match_lines(match_files: DataFrame) -> DataFrame:
    """Return each delivered line with its validation status and, if 'ok', its typed values.

    The status is the first that applies: 'bad_shape' (malformed quoting, or a field count that
    differs from the header's), 'bad_value' (a field cannot be parsed as its type), 'no_id' or 'ok'.
    """
    schema = StructType.fromDDL(SCHEMAS["match_results"])
    raw_cols = {
        f"{name}_text": unquote(F.get("fields", F.col("positions")[i]))
        for i, name in enumerate(RESULT_COLUMNS)
    }
    parsed_cols = {
        f.name: parse_strict(F.col(f"{f.name}_text"), f.dataType) for f in schema
    }
    is_well_formed = F.coalesce(F.array_size("fields") == F.col("width"), F.lit(False))
    parse_failures = (
        F.col(f"{name}_text").isNotNull() & F.isnull(name) for name in RESULT_COLUMNS
    )
    status = (
        F.when(~is_well_formed, "bad_shape")
        .when(any_of(parse_failures), "bad_value")
        .when(F.isnull("match_id"), "no_id")
        .otherwise("ok")
    )
    valid_cols = (
        F.when(F.col("status") == "ok", F.col(name)).alias(name)
        for name in RESULT_COLUMNS
    )
    # Checkpoint so that a filter on the status is not pushed down below the repartition.
    return checkpointed(
        split_match_files(match_files)
        .withColumn("fields", split_fields(F.col("text")))
        .withColumns(raw_cols)
        .withColumns(parsed_cols)
        .withColumn("status", status)
        .select("file_id", "received_at", "line_no", "text", "status", *valid_cols)
    )


def original_results(match_results: DataFrame) -> DataFrame:
    """Return each match's uncorrected result values as the struct `original`."""
    return match_results.select("match_id", F.struct(*RESULT_VALUES).alias("original"))


def latest_corrections(lines: DataFrame) -> DataFrame:
    """Return each match's latest valid non-null values with arrival metadata, as `<column>_sent`."""

    def latest_non_null(name: str) -> Column:
        versioned_value = F.struct(
            "received_at", "file_id", "line_no", F.col(name).alias("value")
        )
        return F.max(F.when(F.col(name).isNotNull(), versioned_value)).alias(
            f"{name}_sent"
        )

    return (
        lines.where(F.col("status") == "ok")
        .groupBy("match_id")
        .agg(*map(latest_non_null, RESULT_VALUES))
    )


def merge_results(*sources: DataFrame) -> DataFrame:
    """Combine earlier merges, `original_results` and `latest_corrections` into one row per match.

    Each row holds the merged values, their provenance and a status. A later merge can therefore
    tell whether a line is newer than the stored value, even after the older files are deleted.
    `original` comes from the last source in which it is non-null.
    """
    indexed_dfs = (
        source.withColumn("source", F.lit(index))
        for index, source in enumerate(sources)
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), indexed_dfs
    )
    original = F.max_by("original", F.when(F.isnotnull("original"), F.col("source")))
    latest_cols = (
        F.max(f"{name}_sent").alias(f"{name}_sent") for name in RESULT_VALUES
    )
    resolved_cols = {
        name: F.coalesce(f"{name}_sent.value", f"original.{name}")
        for name in RESULT_VALUES
    }
    status = (
        F.when(F.isnull("original"), "inserted")
        .when(F.struct(*RESULT_VALUES).eqNullSafe(F.col("original")), "unchanged")
        .otherwise("updated")
    )
    merged_df = union_df.groupBy("match_id").agg(
        original.alias("original"), *latest_cols
    )
    return merged_df.withColumns(resolved_cols).withColumn("status", status)
