"""Normalize hero ids and names for use in features and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from earlygame.game import UNUSED_HERO_ID


def close_id_gap(hero_id: Column, unused_id: int = UNUSED_HERO_ID) -> Column:
    """Renumber raw hero ids to be contiguous; the unused id becomes null."""
    return F.when(hero_id < unused_id, hero_id).when(hero_id > unused_id, hero_id - 1)


def join_with_underscores(name: Column) -> Column:
    """Join the words of a name with underscores, splitting on ASCII whitespace only."""
    return F.array_join(F.array_remove(F.split(name, r"\s+"), ""), "_")


def name_slug(name: Column) -> Column:
    """Convert a hero name to its URL slug: underscore-separated, with apostrophes removed."""
    return F.translate(join_with_underscores(name), "'", "")


def link_slug(link: Column) -> Column:
    """Return the path segment before a link's last slash; null if it has no slash."""
    return F.try_element_at(F.split(link, "/"), F.lit(-2))
