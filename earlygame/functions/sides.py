"""Column expressions for the sides and player slots of a match."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from earlygame.functions.columns import total
from earlygame.game import (
    DIRE_SLOTS,
    RADIANT_SLOTS,
    SIDE_BOUNDARY,
    SLOTS,
    metric_columns,
)


def is_radiant() -> Column:
    """Check whether the row's `player_slot` belongs to Radiant."""
    return F.col("player_slot") < SIDE_BOUNDARY


def on_side(side: str) -> Column:
    """Check whether the row belongs to the given side, based on `radiant_player`."""
    return F.col("radiant_player") == (side == "radiant")


def side_won() -> Column:
    """Check whether the row's side won the match, based on `radiant_player` and `radiant_win`."""
    return F.col("radiant_player") == F.col("radiant_win")


def player_slot_bit() -> Column:
    """Encode `player_slot` as a bit flag: bits 1 to 10 for standard slots, bit 0 for any other.

    Aggregating with `bit_or` gives a bitmask of a match's slots, unaffected by duplicate rows.
    """
    return F.expr(
        f"shiftleft(1, CAST(array_position(array{SLOTS}, player_slot) AS INT))"
    )


def has_player_slot(mask_col: str, slot: int) -> Column:
    """Check whether a bitmask of `player_slot_bit` values includes the given standard slot."""
    return F.bit_get(mask_col, F.lit(SLOTS.index(slot) + 1)) == 1


def radiant_lead(metric: str) -> Column:
    """Return Radiant's total of a sampled metric minus Dire's; null if any slot's value is null."""
    radiant, dire = (
        total(F.col(name).cast("long") for name in metric_columns(metric, slots))
        for slots in (RADIANT_SLOTS, DIRE_SLOTS)
    )
    return radiant - dire
