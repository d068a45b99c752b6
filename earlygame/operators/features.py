"""Model features: one row per match, built only from data available at the cutoff.

A feature set consists of the draft followed by blocks of numeric features (measures). The draft is
stored as a sparse array of pick indexes instead of hundreds of mostly zero columns. Every block is
aggregated to one row per match before it is joined, so all joins share one key and none is skewed.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlygame.game import CUTOFF_SECONDS, GOLD_COLUMNS, SIDES, WEALTH_COLUMNS
from earlygame.operators import fights, pages, roles, samples
from earlygame.operators.drafts import HeroChart
from earlygame.operators.matches import labels
from earlygame.sources.logs import MatchLogs
from earlygame.sources.storage import create_local_table


@dataclass(frozen=True)
class FeatureSet:
    """Ordered feature names and a DataFrame with one row per match.

    Each row has match_id, label, `picks` (the ascending indexes of the draft features that are 1)
    and `measures` (the nullable values of all remaining features). Features are computed from the
    first `cutoff` seconds of the match.
    """

    pick_names: tuple[str, ...]
    measure_names: tuple[str, ...]
    rows: DataFrame
    cutoff: int = CUTOFF_SECONDS

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names in index order."""
        return self.pick_names + self.measure_names

    def require(self, names: Sequence[str], cutoff: int) -> None:
        """Refuse a model that was fitted to other features or at another cut-off."""
        if tuple(names) != self.names:
            raise ValueError("the model was fitted to other features")
        if cutoff != self.cutoff:
            raise ValueError(
                f"the model was fitted at a cut-off of {cutoff}, not {self.cutoff}"
            )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "FeatureSet":
        """Return a copy with `func` applied to the underlying DataFrame."""
        return replace(self, rows=func(self.rows))

    def where(self, condition: Column | str) -> "FeatureSet":
        """Return a copy filtered to the matches that satisfy `condition`."""
        return replace(self, rows=self.rows.where(condition))

    def labelled(self) -> "FeatureSet":
        """Filter to matches with a recorded winner."""
        return self.where("label IS NOT NULL")

    def with_measures(self, indexes: Sequence[int]) -> "FeatureSet":
        """Select the draft features and only the measures at the given indexes."""
        selected_sql = ", ".join(f"measures[{index}]" for index in indexes)
        return FeatureSet(
            self.pick_names,
            tuple(self.measure_names[index] for index in indexes),
            self.rows.withColumn(
                "measures", F.expr(f"CAST(array({selected_sql}) AS ARRAY<DOUBLE>)")
            ),
            self.cutoff,
        )

    def name_table(self) -> DataFrame:
        """Return a lookup table of feature index to feature name."""
        schema = "feature_index INT, feature_name STRING"
        return create_local_table(self.rows.sparkSession, enumerate(self.names), schema)

    def cells(self) -> DataFrame:
        """Return the features in long format: one row per match and null or nonzero feature."""
        num_picks = F.size("picks")
        values = F.concat(F.array_repeat(F.lit(1.0), num_picks), "measures")
        position = F.col("place")
        index = F.coalesce(
            F.get("picks", position), position - num_picks + len(self.pick_names)
        )
        return (
            self.rows.select("*", F.posexplode(values).alias("place", "feature_value"))
            .where(~F.col("feature_value").eqNullSafe(0))
            .withColumn("feature_index", index)
            .join(F.broadcast(self.name_table()), "feature_index")
            .select(
                "match_id", "feature_index", "feature_name", "feature_value", "label"
            )
        )

    def with_dense_draft(self) -> "FeatureSet":
        """Add `draft`, a dense multi-hot array built from the runs of zeros between picks."""
        run_ends_sql = f"array_append(picks, {len(self.pick_names)})"
        zeros_sql = "array_repeat(0D, pick - coalesce(get(picks, place - 1), -1) - 1)"
        runs = F.expr(
            f"transform({run_ends_sql}, (pick, place) -> array_append({zeros_sql}, 1D))"
        )
        draft = F.slice(F.flatten(runs), 1, len(self.pick_names))
        return self.transform(lambda df: df.withColumn("draft", draft))

    def arrays(self) -> DataFrame:
        """Return each match's label and all its features as one dense array, preserving nulls."""
        df = (self if "draft" in self.rows.columns else self.with_dense_draft()).rows
        return df.select(
            "match_id", "label", F.concat("draft", "measures").alias("features")
        )

    def vectors(self, fill_value: float = 0.0) -> DataFrame:
        """Assemble a sparse MLlib vector column, `features`, replacing nulls with `fill_value`."""
        imputed = F.transform(
            "measures", lambda value: F.coalesce(value, F.lit(fill_value))
        )
        inputs = self.rows.withColumns(
            {
                "picks": F.col("picks").cast("array<string>"),
                "measures": array_to_vector(imputed),
            }
        )
        vocabulary = [str(index) for index in range(len(self.pick_names))]
        encoder = CountVectorizerModel.from_vocabulary(
            vocabulary, "picks", "draft", binary=True
        )
        assembler = VectorAssembler(
            inputCols=["draft", "measures"], outputCol="features"
        )
        annotated = inputs.withMetadata(
            "measures", {"ml_attr": {"num_attrs": len(self.measure_names)}}
        )
        return assembler.transform(encoder.transform(annotated)).drop(
            "picks", "draft", "measures"
        )


@dataclass(frozen=True)
class FeatureBlock:
    """Named feature expressions, with the per-match tables and derived columns they depend on."""

    tables: dict[str, DataFrame]
    measures: list[tuple[str, Column]]
    derived: dict[str, Column] = field(default_factory=dict)


FeatureBlockFactory = Callable[[MatchLogs, int], FeatureBlock]


def _named_features(names: Iterable[str], to_column: Callable[[str], Column] = F.col):
    return [(name, to_column(name.lower())) for name in names]


def _sampled_peak_wealth(logs: MatchLogs, cutoff: int) -> DataFrame:
    return samples.peak_wealth(logs.player_time, cutoff).withColumn(
        "sampled", F.lit(True)
    )


def wealth(logs: MatchLogs, cutoff: int) -> FeatureBlock:
    """Build features for each player slot's peak gold, last hits and experience."""
    return FeatureBlock(
        {"peaks": _sampled_peak_wealth(logs, cutoff)}, _named_features(WEALTH_COLUMNS)
    )


def growth(logs: MatchLogs, cutoff: int) -> FeatureBlock:
    """Build gold growth features per player slot: all means, then all standard deviations."""
    names = (
        f"{gold_col}_{statistic}"
        for statistic in ("mean", "std")
        for gold_col in GOLD_COLUMNS
    )
    statistics = samples.growth_statistics(logs.player_time, cutoff)
    return FeatureBlock({"growth": statistics}, _named_features(names))


def fight_deaths(logs: MatchLogs, cutoff: int) -> FeatureBlock:
    """Build features for each side's deaths in early team fights."""
    deaths = fights.early_fight_deaths(logs.teamfights, logs.teamfight_players, cutoff)
    return FeatureBlock(
        {"deaths": deaths}, _named_features(fights.DEATH_COLUMNS, F.zeroifnull)
    )


def first_blood(logs: MatchLogs, cutoff: int) -> FeatureBlock:
    """Build flags for which side drew first blood."""
    first_bloods = fights.earliest_first_blood(logs.objectives, cutoff)
    names = ("Dire_Firstblood", "Radiant_Firstblood")
    return FeatureBlock(
        {"first_blood": first_bloods}, _named_features(names, F.zeroifnull)
    )


def counted_roles(logs: MatchLogs, _cutoff: int) -> FeatureBlock:
    """Build each side's hero count per scraped role and its support-to-carry ratio."""
    page_roles = pages.summarize_page_roles(
        pages.join_links_to_roles(logs.index_pages, logs.hero_pages, logs.heroes)
    )
    counts = [
        (f"{role}_{side}", F.col(side)[index])
        for side in SIDES
        for index, role in enumerate(page_roles.vocabulary)
    ]
    ratios = (roles.supports_per_carry(page_roles, side) for side in SIDES)
    return FeatureBlock(
        {"role_counts": roles.count_roles(logs.players, page_roles)},
        [*counts, *zip(roles.CARRY_SUPPORT, ratios)],
    )


def weighted_roles(logs: MatchLogs, _cutoff: int) -> FeatureBlock:
    """Build each side's sums of manually assigned role weights and their carry-support product."""
    sums = roles.sum_role_weights(logs.players, logs.role_weights)
    return FeatureBlock(
        {"role_sums": sums}, _named_features(roles.ROLE_SUMS + roles.CARRY_SUPPORT)
    )


def stacked_roles(logs: MatchLogs, _cutoff: int) -> FeatureBlock:
    """Build flags for whether each side stacks one main role."""
    flags = roles.role_stacking_flags(
        roles.player_main_roles(logs.players, logs.role_weights)
    )
    return FeatureBlock({"stacking": flags}, _named_features(roles.STACKING_FLAGS))


def gold_leads(logs: MatchLogs, cutoff: int) -> FeatureBlock:
    """Flag the side with the richest player and richer carry; null without a roster or samples."""
    masks = roles.seat_masks(logs.players, logs.role_weights)
    has_data = F.col("sampled") & F.col("filled_seats").isNotNull()
    return FeatureBlock(
        {"peaks": _sampled_peak_wealth(logs, cutoff), "seat_masks": masks},
        [(name, F.when(has_data, value)) for name, value in roles.lead_flags().items()],
        roles.gold_lead_conditions(),
    )


# The blocks appended to the draft features in each of the nine feature sets.
FEATURE_SETS: dict[str, tuple[FeatureBlockFactory, ...]] = {
    "features_draft": (),
    "features_wealth": (wealth,),
    "features_growth": (growth,),
    "features_fights": (wealth, fight_deaths),
    "features_roles_binary": (wealth, counted_roles),
    "features_roles_weighted": (wealth, weighted_roles),
    "features_first_blood": (wealth, weighted_roles, first_blood),
    "features_role_check": (wealth, weighted_roles, stacked_roles),
    "features_role_gold": (wealth, gold_leads),
}


def join_feature_blocks(
    matches: DataFrame, blocks: Sequence[FeatureBlock]
) -> DataFrame:
    """Left join the blocks' tables and add their derived columns. Shared tables are joined once."""
    tables = {name: table for block in blocks for name, table in block.tables.items()}
    for table in tables.values():
        matches = matches.join(table, "match_id", "left")
    for block in blocks:
        matches = matches.withColumns(block.derived)
    return matches


def assemble_feature_set(
    logs: MatchLogs, blocks: Sequence[FeatureBlock], cutoff: int = CUTOFF_SECONDS
) -> FeatureSet:
    """Combine the draft and the given blocks into a feature set covering every match."""
    hero_chart = HeroChart.of(logs.heroes)
    drafts = labels(logs.match_results).join(
        hero_chart.picks(logs.players), "match_id", "left"
    )
    measures = [measure for block in blocks for measure in block.measures]
    df = join_feature_blocks(drafts, blocks).select(
        "match_id",
        "label",
        F.coalesce("picks", F.array().cast("array<int>")).alias("picks"),
        F.array(*(value for _, value in measures))
        .cast("array<double>")
        .alias("measures"),
    )
    return FeatureSet(
        hero_chart.pick_names, tuple(name for name, _ in measures), df, cutoff
    )


def feature_set(logs: MatchLogs, name: str, cutoff: int = CUTOFF_SECONDS) -> FeatureSet:
    """Build the feature set registered under `name` in `FEATURE_SETS`."""
    return assemble_feature_set(
        logs, [factory(logs, cutoff) for factory in FEATURE_SETS[name]], cutoff
    )


def combined_feature_sets(
    logs: MatchLogs, names: Iterable[str], cutoff: int = CUTOFF_SECONDS
) -> tuple[FeatureSet, dict[str, tuple[int, ...]]]:
    """Merge several feature sets into one and return it with each set's measure indexes."""
    factories_by_set = {name: FEATURE_SETS[name] for name in names}
    blocks, index_ranges, offset = [], {}, 0
    for factory in dict.fromkeys(
        factory for factories in factories_by_set.values() for factory in factories
    ):
        blocks.append(factory(logs, cutoff))
        index_ranges[factory] = range(offset, offset + len(blocks[-1].measures))
        offset = index_ranges[factory].stop
    indexes = {
        name: tuple(index for factory in factories for index in index_ranges[factory])
        for name, factories in factories_by_set.items()
    }
    return assemble_feature_set(logs, blocks, cutoff), indexes


def wealth_over_time(
    logs: MatchLogs, time_marks: Sequence[int]
) -> tuple[FeatureSet, dict[int, tuple[int, ...]]]:
    """Return the draft and peak wealth at each time mark, with each mark's measure indexes."""
    width = len(WEALTH_COLUMNS)
    peaks = F.struct("time_mark", F.array(*WEALTH_COLUMNS).cast("array<double>"))
    peaks_by_mark = (
        samples.peak_wealth_at_marks(logs.player_time, time_marks)
        .groupBy("match_id")
        .agg(F.map_from_entries(F.collect_list(peaks)).alias("by_mark"))
    )
    nulls = F.array_repeat(F.lit(None).cast("double"), width)
    measures = F.concat(
        *(F.coalesce(F.col("by_mark")[mark], nulls) for mark in time_marks)
    )
    draft = assemble_feature_set(logs, [])
    df = draft.rows.join(peaks_by_mark, "match_id", "left").withColumn(
        "measures", measures
    )
    names = tuple(f"{name}_at_{mark}" for mark in time_marks for name in WEALTH_COLUMNS)
    indexes = {
        mark: tuple(range(i * width, (i + 1) * width))
        for i, mark in enumerate(time_marks)
    }
    return (
        FeatureSet(draft.pick_names, names, df.drop("by_mark"), max(time_marks)),
        indexes,
    )


def profile_features(
    features: FeatureSet, match_count: int, radiant_wins: int
) -> DataFrame:
    """Compute each feature's null count, mean, standard deviation and correlation with the label.

    Expects labelled matches. Only nonzero values are aggregated. The zeros, including nulls, are
    then merged in as a second group with mean and variance 0, so the totals must be passed in.
    """
    value = F.col("feature_value")
    nonzero_count = F.col("filled")
    nonzero_mean = F.col("center")
    nonzero_stats = (
        features.cells()
        .groupBy("feature_index")
        .agg(
            F.count_if(value.isNull()).alias("null_count"),
            F.count(value).alias("filled"),
            F.avg(value).alias("center"),
            F.when(F.min(value) < F.max(value), F.var_pop(value)).alias("variance"),
            F.sum(value * F.col("label")).alias("sum_in_wins"),
        )
    )
    density = F.try_divide(nonzero_count, F.lit(match_count))
    sum_squares = nonzero_count * (
        F.col("variance") + nonzero_mean * nonzero_mean * (1 - density)
    )
    label_sum_squares = (
        radiant_wins * (match_count - radiant_wins) / max(match_count, 1)
    )
    sum_products = F.col("sum_in_wins") - nonzero_mean * density * radiant_wins
    return (
        features.name_table()
        .join(nonzero_stats, "feature_index", "left")
        .fillna(0)
        .select(
            "feature_index",
            "feature_name",
            "null_count",
            (nonzero_mean * density).alias("mean"),
            F.sqrt(F.try_divide(sum_squares, F.lit(match_count - 1))).alias("std"),
            F.try_divide(sum_products, F.sqrt(sum_squares * label_sum_squares)).alias(
                "label_corr"
            ),
        )
    )
