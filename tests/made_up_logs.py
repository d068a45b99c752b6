"""Builders for small test logs. All data, including the malformed files and pages, is synthetic."""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from earlygame.game import FIRST_BLOOD_EVENT, SLOTS, WEALTH_COLUMNS, WEIGHTED_ROLES
from earlygame.sources.logs import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
INT_MAX = 2**31 - 1
INT_MIN = -(2**31)
EXTREME_SECONDS = (INT_MIN, -200_000, -32_769, 32_768, 40_000, INT_MAX)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  padded\t",
    '"',
    '""',
    'say "gg", then leave',
    "two\nlines",
    "two\r\nlines",
    "bare\rreturn",
    "\n",
    "ends in a backslash\\",
    '\\"',
    "\\N",
    "null",
    "#not a comment",
    "naïve 🎲   ﻿",
    "nul\x00byte",
]

EDGE_CASE_HEROES = {
    0: "Zero",
    1: " Old  King's\tGuard ",
    2: "St. Ember",
    3: "Twin",
    5: "Tw'in",
    8: "twin",
    23: "Émile the\x0bBold",
    24: "Gap `Filler`",
    25: "",
    60: "Sixty-Four",
    61: "Quiet One",
    113: "Last",
    2**40: "Far Away",
}

EDGE_CASE_FILES = [
    None,
    "",
    "match_id,duration",
    "match_id,start_time,duration,game_mode,radiant_win\n1,5,6,7,TRUE\n\n2,,,,\n,1,1,1,false\n",
    'radiant_win,"match_id",note\r\nfAlSe,"3","a ""b"", c"\r\n"",9001,\r\ntrue,"",x\r\n',
    "match_id,duration,duration,Match_Id\n4,10,20,5\n4,,30,5\n9002,-0,x,y\n007,1,1,1",
    'match_id,note\n5,"open\n5,st"ray\n5,"a"b\n5\n5,1,2\n 5,x\n+5,x\n5.0,x\n٥,x\n-,x\n,\n \n',
    "match_id,duration\n6,2147483647\n6,2147483648\n9223372036854775808,1\n-9223372036854775808,1",
    "match_id,radiant_win\n7,yes\n7,1\n7,t\n7, true\nmatch_id,radiant_win\n7,true\r",
    "duration\n15\n",
    "\n8\n8,1",
    'match_id,"broken\n8,1',
    "match_id,game_mode\n1,99\n1,98\n10,\n",
]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a log table's declared schema. Missing columns are null."""
    columns = map(str.split, SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist(rows, schema)


def write_logs(logs_dir: Path, **tables: list[dict]) -> str:
    """Write every log table to a directory as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), logs_dir / f"{name}.parquet"
        )
    return str(logs_dir)


def make_roster(
    match_id: int, hero_ids=range(1, 11), account_ids=(None,) * 10
) -> list[dict]:
    """Build a match's player rows in slot order, one per given hero."""
    return [
        {
            "match_id": match_id,
            "player_slot": slot,
            "hero_id": hero_id,
            "account_id": account_id,
        }
        for slot, hero_id, account_id in zip(SLOTS, hero_ids, account_ids)
    ]


def make_heroes(count: int) -> list[dict]:
    """Build hero rows with IDs 1 to `count`."""
    return [
        {"hero_id": hero_id, "localized_name": f"Hero {hero_id}"}
        for hero_id in range(1, count + 1)
    ]


def make_edge_case_tables(
    seed: int = 7, num_matches: int = 70
) -> dict[str, list[dict]]:
    """Build log tables with nulls, duplicates, ties, invalid slots, extreme values and unusual text."""
    rng = random.Random(seed)
    match_ids = [0, -4, 2**62, *range(1, num_matches)]

    def sample_match_ids() -> list[int]:
        return [
            match_id for match_id in match_ids if match_id == 0 or rng.random() < 0.9
        ]

    tables = {
        "match_results": [
            _random_result(rng, match_id) for match_id in sample_match_ids()
        ],
        "players": [
            row
            for match_id in sample_match_ids()
            for row in _random_players(rng, match_id)
        ],
        "player_time": [
            row for match_id in sample_match_ids() for row in _samples(rng, match_id)
        ],
        "teamfights": [
            row
            for match_id in sample_match_ids()
            for row in _random_fights(rng, match_id)
        ],
        "teamfight_players": _random_fight_log(rng, sample_match_ids()),
        "objectives": [
            _random_event(rng, rng.choice([0, *rng.sample(match_ids, 2)]))
            for _ in range(400)
        ],
        "heroes": [
            {"hero_id": k, "localized_name": v} for k, v in EDGE_CASE_HEROES.items()
        ],
        "role_weights": [
            _make_role_weights(rng, hero_id)
            for hero_id in [*list(EDGE_CASE_HEROES)[2:], 999]
        ],
        "match_files": [
            {
                "file_id": -i,
                "received_at": datetime(2024, 1, 1 + i % 3),
                "content": content,
            }
            for i, content in enumerate(EDGE_CASE_FILES)
        ],
        **_make_page_tables(),
    }
    tables["role_weights"].append({"hero_id": 1, "carry": math.nan})
    for name in ("players", "player_time", "teamfights", "objectives"):
        tables[name] += rng.sample(tables[name], len(tables[name]) // 8)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_result(rng: random.Random, match_id: int) -> dict:
    boundary_times = [
        None,
        -1,
        0,
        253402300799,
        253402300800,
        2**63 - 1,
        1709510399,
        1709510400,
    ]
    typical_time = 1709510400 + rng.randrange(28 * 86400)
    return {
        "match_id": match_id,
        "start_time": (
            rng.choice(boundary_times) if rng.random() < 0.3 else typical_time
        ),
        "duration": rng.choice([None, 30, 2400]),
        "game_mode": rng.choice([None, 1, 22]),
        "radiant_win": rng.choice([None, True, True, True, False, False, False]),
    }


def _random_players(rng: random.Random, match_id: int) -> list[dict]:
    oversized_roster = [*SLOTS, *range(5, 30)]
    invalid_rosters = [
        SLOTS[:5],
        SLOTS[3:],
        [*SLOTS, 49, 50, -1],
        [7, 50],
        oversized_roster,
    ]
    slots = (
        oversized_roster
        if match_id in (0, 1)
        else rng.choice([SLOTS] * 6 + invalid_rosters)
    )
    return [
        {
            "match_id": match_id,
            "player_slot": slot,
            "account_id": rng.choice([None, 0, -3, 2**40, *range(1, 150)]),
            "hero_id": rng.choice([None, 999, *EDGE_CASE_HEROES, *EDGE_CASE_HEROES]),
            "kills": rng.choice([None, 0, INT_MAX]),
            "deaths": rng.choice([None, 3]),
            "assists": rng.choice([None, 9]),
            "action_count": rng.choice([None, 0.1, 1e-320, 1234.5]),
        }
        for slot in slots
    ]


def _samples(rng: random.Random, match_id: int) -> list[dict]:
    candidate_times = [
        -60,
        0,
        59,
        60,
        61,
        120,
        180,
        181,
        300,
        360,
        361,
        599,
        600,
        601,
        900,
        *EXTREME_SECONDS,
    ]
    times = (
        rng.choices(candidate_times, k=300)
        if match_id == 0
        else rng.sample(candidate_times, rng.randint(1, 14))
    )
    pattern = rng.choice(["rising", "rising", "idle", "tied", "gappy", "extreme"])

    def random_value(second: int) -> int | None:
        minute = min(max(second, 0), 1200) // 60
        return {
            "rising": 150 * minute + rng.randrange(140),
            "idle": 100 * minute,
            "tied": rng.randrange(2),
            "gappy": rng.choice([None, rng.randrange(900)]),
            "extreme": rng.choice([INT_MIN, INT_MAX, 0]),
        }[pattern]

    null_columns = rng.choice([(), (), (), WEALTH_COLUMNS[:3], WEALTH_COLUMNS[15:]])
    columns = [name for name in WEALTH_COLUMNS if name not in null_columns]
    return [
        {
            "match_id": match_id,
            "times": t,
            **{name: random_value(t) for name in columns},
        }
        for t in times
    ]


def _random_fights(rng: random.Random, match_id: int) -> list[dict]:
    seconds = [
        None,
        -100,
        0,
        60,
        100,
        300,
        599,
        600,
        601,
        2000,
        -70_000,
        40_000,
        INT_MAX,
    ]
    return [
        {
            "match_id": match_id,
            "fight_start": rng.choice(seconds),
            "fight_end": rng.choice(seconds),
        }
        for _ in range(40 if match_id == 0 else rng.randrange(5))
    ]


def _random_fight_log(rng: random.Random, match_ids: list[int]) -> list[dict]:
    row_match_ids = [
        m
        for m in match_ids
        for _ in range(600 if m == 0 else rng.choice([3, 10, 20, 30]))
    ]
    row_ordinals = rng.sample(range(-(2**20), 2**21), len(row_match_ids))
    return [
        {
            "row_ord": row_ord,
            "match_id": match_id,
            "player_slot": rng.choice([None, 49, 50, 51, *SLOTS]),
            "deaths": rng.choice([None, 0, 1, 2, INT_MAX]),
        }
        for row_ord, match_id in zip(row_ordinals, row_match_ids)
    ]


def _random_event(rng: random.Random, match_id: int) -> dict:
    invalid_subtypes = [None, "", FIRST_BLOOD_EVENT.lower(), f" {FIRST_BLOOD_EVENT}"]
    return {
        "match_id": match_id,
        "event_key": rng.choice(EDGE_CASE_TEXTS),
        "slot": rng.choice([None, -1, 0, 4, 5, 9]),
        "subtype": rng.choice([FIRST_BLOOD_EVENT] * 5 + invalid_subtypes),
        "event_time": rng.choice([None, -30, 90, 90, 600, 601]),
    }


def _make_role_weights(rng: random.Random, hero_id: int) -> dict:
    weights = [None, math.nan, 0.0, 0.0, 0.25, 0.5, 0.5]
    return {
        "hero_id": hero_id,
        **{role.lower(): rng.choice(weights) for role in WEIGHTED_ROLES},
    }


def _make_page_tables() -> dict[str, list[dict]]:
    index_html = """<!DOCTYPE html><title>1 < 2</title>
        <A HREF = '/h/Old_Kings_Guard/' CLASS = "big\theroPickerIconLink">it's him</A>
        <a class=heroPickerIconLink href=/h/St._Ember/ >x</a>
        <a title="a > b href='/no/'" class="heroPickerIconLink" href="/h/Twin/">x</a>
        <a data-href="/no/" class="heroPickerIconLink" href="/h/Twin/?a=1&amp;b=2">x</a>
        <a class="heroPicker&#73;conLink"href="/h/&Eacute;mile&nbsp;the&#x5f;Bold/"/>
        <a class="heroPickerIconLink" href="/h/Twin/">again</a>
        <a class="heroPickerIconLink" href=" /h/Stranger/ ">x</a>
        <a class="heroPickerIconLink" href="no-slash">x</a>
        <a class="heroPickerIconLink" href="/h//">x</a><a class="heroPickerIconLink" href="">x</a>
        <a class="heroPickerIconLink" href="/h/Last/">never stored</a>
        <a class="heroPickerIconLink">no href</a>
        <a data-class="heroPickerIconLink" href="/no/">x</a>
        <a class="heropickericonlink heroPickerIconLinks" href="/no/">x</a>
        <area class="heroPickerIconLink" href="/no/">
        <!-- > <a class="heroPickerIconLink" href="/no/">
        --><img alt='<a class="heroPickerIconLink" href="/no/">'><img alt="<!--">
        <script>write('<a class="heroPickerIconLink" href="/no/">')</script>
        <a class="heroPickerIconLink" href="/h/twin/">after all that</a>"""
    fetches = [
        ("/h/Old_Kings_Guard/", None),
        ("/h/Old_Kings_Guard/", "<p>busy</p><pre id='heroBioRoles'>No</pre>"),
        (
            "/h/Old_Kings_Guard/",
            "<P\nID=heroBioRoles><b>Melee</b> &#45; Carry - Carry</P>",
        ),
        ("/h/Old_Kings_Guard/", "<p id='heroBioRoles'>Revised</p>"),
        (
            "/h/St._Ember/",
            '<p id="heroBioRoles">Sup<!-- </p> -->port -  - carry  - A.b`c</p>',
        ),
        (
            "/h/Twin/",
            '<p id="herobioroles">No</p><p title=">" id="heroBioRoles">Support</p >',
        ),
        (
            "/h/Twin/?a=1&b=2",
            '<p id="heroBioRoles">Carry - a|b</p><p id="heroBioRoles">No</p>',
        ),
        (
            "/h/Émile the_Bold/",
            '<p id="heroBioRoles">&lt;b&gt; - 🎲 - ｚ - &amp;amp;</p>',
        ),
        (
            " /h/Stranger/ ",
            '<p id="heroBioRoles"><i title="a>b">Scout</i><br> - 1 < 2</p>',
        ),
        ("/h//", '<!-- <p id="heroBioRoles">No</p> --><p id="heroBioRoles"></p>'),
        ("/h/Unlinked/", '<p id="heroBioRoles">Ghost</p>'),
        (
            "/h/twin/",
            "<p>" + "<b>long</b> " * 20_000 + '</p><p id="heroBioRoles">Carry\n</p>',
        ),
    ]
    return {
        "index_pages": [
            {"fetch_id": fetch_id, "url": "/heroes/", "html": html}
            for fetch_id, html in enumerate([index_html, None, "", index_html])
        ],
        "hero_pages": [
            {"fetch_id": fetch_id, "url": url, "html": html}
            for fetch_id, (url, html) in enumerate(fetches)
        ],
    }
