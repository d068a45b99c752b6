"""Jobs that build the nine model feature sets.

Each `features_*` job returns a set in sparse long format: one row per null or nonzero value, with
the feature index, feature name and match label. For one vector per match, use `feature_vectors`.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlygame.game import CUTOFF_SECONDS
from earlygame.operators.features import (
    FEATURE_SETS,
    combined_feature_sets,
    feature_set,
    profile_features,
)
from earlygame.operators.matches import win_counts_by_side
from earlygame.session import run_in_parallel
from earlygame.sources.arrivals import fingerprint
from earlygame.sources.logs import SCHEMAS, MatchLogs
from earlygame.sources.storage import (
    checkpointed,
    list_committed_tables,
    resolve_output_folder,
    materialize,
)

STORED_SET_SCHEMA = "match_id BIGINT, label INT, features ARRAY<DOUBLE>"


def features_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the draft features only: one binary indicator per hero and side."""
    return feature_set(MatchLogs(spark, data_dir), "features_draft").cells()


def features_wealth(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return the final model's features: picks and each player's max gold, last hits and XP."""
    return feature_set(MatchLogs(spark, data_dir), "features_wealth", cutoff).cells()


def features_growth(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return picks and the mean and standard deviation of each player's gold growth."""
    return feature_set(MatchLogs(spark, data_dir), "features_growth", cutoff).cells()


def features_fights(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return picks, wealth and each side's deaths in early team fights."""
    return feature_set(MatchLogs(spark, data_dir), "features_fights", cutoff).cells()


def features_roles_binary(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return picks, wealth, and each side's hero-page role counts and support-to-carry ratio."""
    return feature_set(
        MatchLogs(spark, data_dir), "features_roles_binary", cutoff
    ).cells()


def features_roles_weighted(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return picks, wealth and each side's role composition from manually assigned weights."""
    return feature_set(
        MatchLogs(spark, data_dir), "features_roles_weighted", cutoff
    ).cells()


def features_first_blood(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return picks, wealth, weighted roles and the side that drew first blood."""
    return feature_set(
        MatchLogs(spark, data_dir), "features_first_blood", cutoff
    ).cells()


def features_role_check(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return picks, wealth, weighted roles and whether each side has too many of one role."""
    return feature_set(
        MatchLogs(spark, data_dir), "features_role_check", cutoff
    ).cells()


def features_role_gold(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_SECONDS
) -> DataFrame:
    """Return picks, wealth and which side leads in top-player gold and in carry gold."""
    return feature_set(MatchLogs(spark, data_dir), "features_role_gold", cutoff).cells()


def feature_vectors(
    spark: SparkSession,
    data_dir: str,
    name: str = "features_wealth",
    cutoff: int = CUTOFF_SECONDS,
) -> DataFrame:
    """Return the named set as one MLlib vector and label per match, with null features as 0."""
    return feature_set(MatchLogs(spark, data_dir), name, cutoff).vectors()


def build_feature_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = CUTOFF_SECONDS,
) -> DataFrame:
    """Write all nine feature sets, one row per match, and report the shape and sparsity of each.

    Each set is written to `cutoff_<seconds>/<name>` and its ordered feature names to
    `<name>_names`. Sets that an earlier run committed from identical input files are reused; the
    rest are built together from the raw logs.
    """
    logs = MatchLogs(spark, data_dir)
    folder = (
        f"{resolve_output_folder(spark, output_dir, 'feature-sets')}/cutoff_{cutoff}"
    )
    lineage = {"input_files": fingerprint(logs, set(SCHEMAS) - {"match_files"})}
    committed = list_committed_tables(spark, folder)
    to_build = [
        n
        for n in FEATURE_SETS
        if n not in committed or _read_lineage(spark, folder, n) != lineage
    ]
    if to_build:
        combined, positions = combined_feature_sets(logs, to_build, cutoff)
        combined = combined.with_dense_draft().transform(checkpointed)

        def write_feature_set(name: str) -> None:
            features = combined.with_measures(positions[name])
            materialize(features.name_table().coalesce(1), f"{folder}/{name}_names")
            materialize(
                features.arrays().withMetadata("features", lineage), f"{folder}/{name}"
            )

        run_in_parallel(spark, write_feature_set, to_build)
    return _shapes(spark, folder)


def _read_lineage(spark: SparkSession, folder: str, name: str) -> dict:
    """Read a set's lineage, which is stored in its column metadata to stay in sync with the data."""
    return spark.read.parquet(f"{folder}/{name}").schema["features"].metadata


def _shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize all sets and their name tables in one aggregation, without exploding the arrays."""

    def union_feature_sets(suffix: str, schema: str) -> DataFrame:
        reader = spark.read.schema(schema)
        tables = (
            reader.parquet(f"{folder}/{name}{suffix}").withColumn(
                "feature_set", F.lit(name)
            )
            for name in FEATURE_SETS
        )
        return reduce(DataFrame.union, tables)

    row_sum = F.aggregate("known", F.lit(0.0), lambda acc, x: acc + x)
    return (
        union_feature_sets("", STORED_SET_SCHEMA)
        .withColumn("filled", F.array_remove("features", 0.0))
        .withColumn("known", F.array_compact("filled"))
        .unionByName(
            union_feature_sets("_names", "feature_index INT"), allowMissingColumns=True
        )
        .groupBy("feature_set")
        .agg(
            F.count("match_id").alias("matches"),
            F.count("label").alias("labelled"),
            F.count("feature_index").cast("int").alias("width"),
            F.zeroifnull(F.sum(F.array_size("filled") - F.array_size("known"))).alias(
                "null_cells"
            ),
            F.zeroifnull(F.sum(F.array_size("known"))).alias("nonzero_cells"),
            F.zeroifnull(F.sum(row_sum)).alias("total"),
        )
    )


def feature_profile(
    spark: SparkSession,
    data_dir: str,
    name: str = "features_wealth",
    cutoff: int = CUTOFF_SECONDS,
) -> DataFrame:
    """Return each feature's null count, mean, stddev and label correlation in decided matches."""
    logs = MatchLogs(spark, data_dir)
    win_counts = win_counts_by_side(logs.match_results).first()
    features = feature_set(logs, name, cutoff).labelled()
    return profile_features(
        features,
        win_counts.radiant_wins + win_counts.dire_wins,
        win_counts.radiant_wins,
    )
