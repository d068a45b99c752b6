"""Parse hero roles from stored HTML of the game's web pages. Makes no network requests."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlygame.functions import markup
from earlygame.functions.columns import flag
from earlygame.functions.names import link_slug, name_slug
from earlygame.game import IGNORED_PAGE_ROLES
from earlygame.sources.storage import checkpointed, collect_bounded

# Site markup: the CSS class of hero links, the id of the roles paragraph and the role delimiter.
HERO_LINK_CLASS = "heroPickerIconLink"
ROLES_ELEMENT_ID = "heroBioRoles"
ROLE_SEPARATOR = " - "
# Every role becomes two model features. A vocabulary above this limit means the markup changed.
MAX_ROLES = 1_000


def hero_links(index_pages: DataFrame) -> DataFrame:
    """Extract the hero links from each fetched index page, numbered in document order."""
    tags = index_pages.select(
        "fetch_id",
        F.posexplode(markup.extract_start_tags(F.col("html"), "a")).alias(
            "position", "tag"
        ),
    )
    anchors = tags.select(
        "fetch_id",
        "position",
        markup.extract_attribute(F.col("tag"), "href").alias("link"),
        F.split(markup.extract_attribute(F.col("tag"), "class"), r"\s+").alias(
            "classes"
        ),
    )
    link_no = F.row_number().over(Window.partitionBy("fetch_id").orderBy("position"))
    return anchors.where(
        F.col("link").isNotNull() & F.array_contains("classes", HERO_LINK_CLASS)
    ).select("fetch_id", link_no.alias("link_no"), "link")


def role_lists(hero_pages: DataFrame) -> DataFrame:
    """Extract the array of roles from each fetched hero page that has a roles paragraph."""
    paragraph = F.col("paragraph")
    exploded_paragraphs = F.posexplode(markup.extract_paragraphs(F.col("html"))).alias(
        "position", "paragraph"
    )
    return (
        hero_pages.select("fetch_id", "url", exploded_paragraphs)
        .where(markup.extract_attribute(paragraph, "id") == ROLES_ELEMENT_ID)
        .groupBy("fetch_id", "url")
        .agg(F.min_by(paragraph, "position").alias("paragraph"))
        .withColumn("roles", F.split(markup.extract_text(paragraph), ROLE_SEPARATOR))
        .drop("paragraph")
    )


def hero_slugs(heroes: DataFrame) -> DataFrame:
    """Map each URL slug to a hero id, keeping the highest id when heroes share a slug."""
    slug = name_slug(F.col("localized_name")).alias("slug")
    return heroes.groupBy(slug).agg(F.max("hero_id").alias("hero_id"))


def join_links_to_roles(
    index_pages: DataFrame, hero_pages: DataFrame, heroes: DataFrame
) -> DataFrame:
    """Join each distinct hero link to its hero id and the roles from its first valid fetch.

    hero_id is null if the link has no match in `heroes`, and roles is null until a fetch succeeds.
    """
    first_valid_fetches = (
        role_lists(hero_pages)
        .groupBy(F.col("url").alias("link"))
        .agg(
            F.min("fetch_id").alias("fetch_id"),
            F.min_by("roles", "fetch_id").alias("roles"),
        )
    )
    return (
        hero_links(index_pages)
        .select("link")
        .distinct()
        .join(first_valid_fetches, "link", "left")
        .withColumn("slug", link_slug(F.col("link")))
        .join(hero_slugs(heroes), "slug", "left")
        .select("link", "slug", "hero_id", "fetch_id", "roles")
    )


@dataclass(frozen=True)
class PageRoles:
    """The sorted role vocabulary and the array of roles for each hero with a valid page."""

    vocabulary: tuple[str, ...]
    by_hero: DataFrame

    def vocabulary_column(self) -> Column:
        """Return the vocabulary as an array literal."""
        return F.lit(list(self.vocabulary)).cast("array<string>")

    def matrix(self, heroes: DataFrame) -> DataFrame:
        """Return one row per hero and vocabulary role, with a has_role flag."""
        exploded_roles = F.posexplode(self.vocabulary_column()).alias(
            "role_ord", "role"
        )
        has_role = flag(F.array_contains("roles", F.col("role")))
        return (
            heroes.join(self.by_hero, "hero_id", "left")
            .select("hero_id", "roles", exploded_roles)
            .select("hero_id", "role", "role_ord", has_role.alias("has_role"))
        )


def summarize_page_roles(
    links: DataFrame, ignored_roles: Sequence[str] = IGNORED_PAGE_ROLES
) -> PageRoles:
    """Summarize `join_links_to_roles` output. Unmatched links still add roles to the vocabulary."""
    hero_roles = checkpointed(
        links.select("hero_id", F.explode("roles").alias("role")).where(
            ~F.col("role").isin(list(ignored_roles))
        )
    )
    roles = collect_bounded(
        hero_roles.select("role").distinct(), MAX_ROLES, "different roles"
    )
    return PageRoles(
        vocabulary=tuple(sorted(row.role for row in roles)),
        by_hero=hero_roles.groupBy("hero_id").agg(F.collect_set("role").alias("roles")),
    )
