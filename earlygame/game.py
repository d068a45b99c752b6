"""Game and log format constants shared across jobs."""

# Features only use data up to this second of the match clock.
CUTOFF_SECONDS = 600
SAMPLE_INTERVAL_SECONDS = 60
# Passive gold that a player earns per sample interval.
IDLE_INCOME = 100

SIDES = ("radiant", "dire")
RADIANT_SLOTS = (0, 1, 2, 3, 4)
DIRE_SLOTS = (128, 129, 130, 131, 132)
SLOTS = RADIANT_SLOTS + DIRE_SLOTS
# A player_slot below this is Radiant.
SIDE_BOUNDARY = 50
# Announced events number the players 0-9 instead; a slot below this is Radiant.
EVENT_SIDE_BOUNDARY = 5

# The game never assigned this hero id.
UNUSED_HERO_ID = 24
ANONYMOUS_ACCOUNT = 0
FIRST_BLOOD_EVENT = "CHAT_MESSAGE_FIRSTBLOOD"

# Roles with manually assigned weights, in tie-break order for a hero's primary role.
WEIGHTED_ROLES = ("Carry", "Mid", "Offlane", "Farm_Support", "Hard_Support")
# Tags on hero web pages that are excluded from the role features.
IGNORED_PAGE_ROLES = (
    "Pusher",
    "Ranged",
    "Melee",
    "Durable",
    "Escape",
    "Jungler",
    "Nuker",
)

# Per-player metrics in each sample: current gold, last hits and experience.
METRICS = ("gold", "lh", "xp")


def sample_column(metric: str, slot: int) -> str:
    """Return the per-minute log's column name for a metric and player slot."""
    return f"{metric}_t_{slot}"


def metric_columns(metric: str, slots: tuple[int, ...] = SLOTS) -> tuple[str, ...]:
    """Return the per-minute log's column names for a metric, in slot order."""
    return tuple(sample_column(metric, slot) for slot in slots)


WEALTH_COLUMNS = tuple(
    sample_column(metric, slot) for slot in SLOTS for metric in METRICS
)
GOLD_COLUMNS = metric_columns("gold")
