"""Hero role jobs based on pages crawled from the game's website."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlygame.functions.columns import explode_structs, record
from earlygame.game import SIDES
from earlygame.operators import pages, roles
from earlygame.sources.logs import MatchLogs
from earlygame.sources.storage import resolve_output_folder, materialize


def extract_hero_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hero links from each stored index page, numbered in document order."""
    return pages.hero_links(MatchLogs(spark, data_dir).index_pages)


def extract_hero_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the roles from each stored hero page verbatim, numbered in document order."""
    role_lists = pages.role_lists(MatchLogs(spark, data_dir).hero_pages)
    return role_lists.select("fetch_id", "url", F.posexplode("roles")).selectExpr(
        "fetch_id", "url", "pos + 1 AS role_no", "col AS role"
    )


def collect_hero_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each hero link with its hero and the pipe-delimited roles from its first valid fetch.

    Links with no valid fetch yet are also written to `links_to_retry` for the crawler.
    """
    logs = MatchLogs(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "hero-roles")
    links = pages.join_links_to_roles(logs.index_pages, logs.hero_pages, logs.heroes)
    hero_roles = materialize(
        links.withColumn("roles", F.array_join("roles", "|")),
        f"{output_path}/hero_roles",
    )
    materialize(
        hero_roles.where("fetch_id IS NULL").select("link"),
        f"{output_path}/links_to_retry",
    )
    return hero_roles


def role_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a binary flag for each hero and each role in the crawled pages' role vocabulary."""
    logs = MatchLogs(spark, data_dir)
    return _load_page_roles(logs).matrix(logs.heroes)


def role_composition_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heroes per match, side and role in the vocabulary."""
    logs = MatchLogs(spark, data_dir)
    page_roles = _load_page_roles(logs)
    side_structs = (record(side=F.lit(side), counts=F.col(side)) for side in SIDES)
    counts_by_role = F.map_from_arrays(page_roles.vocabulary_column(), "counts")
    return (
        roles.count_roles(logs.players, page_roles)
        .select("match_id", explode_structs(side_structs))
        .select(
            "match_id", "side", F.explode(counts_by_role).alias("role", "role_count")
        )
    )


def support_per_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's support-to-carry ratio from the roles listed on the hero pages."""
    logs = MatchLogs(spark, data_dir)
    page_roles = _load_page_roles(logs)
    ratios = (
        roles.supports_per_carry(page_roles, side).alias(f"carry_support_{side}")
        for side in SIDES
    )
    return roles.count_roles(logs.players, page_roles).select("match_id", *ratios)


def _load_page_roles(logs: MatchLogs) -> pages.PageRoles:
    return pages.summarize_page_roles(
        pages.join_links_to_roles(logs.index_pages, logs.hero_pages, logs.heroes)
    )
