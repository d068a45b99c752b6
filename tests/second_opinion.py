"""Independent test oracles for Spark results: DuckDB over the same files, and an HTML parser."""

import math
from html.parser import HTMLParser

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earlygame.plans.feature_sets_sql import DENSE_FEATURES
from earlygame.sources.logs import SCHEMAS


class HeroPageParser(HTMLParser):
    """Collects a page's hero links and the text of its first roles paragraph."""

    def __init__(self, html: str | None):
        super().__init__()
        self.links = []
        self.role_text = None
        self._inside = False
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        classes = (attributes.get("class") or "").split()
        if tag == "a" and "href" in attributes and "heroPickerIconLink" in classes:
            self.links.append(attributes["href"] or "")
        if (
            tag == "p"
            and attributes.get("id") == "heroBioRoles"
            and self.role_text is None
        ):
            self.role_text, self._inside = "", True

    def handle_endtag(self, tag):
        self._inside = self._inside and tag != "p"

    def handle_data(self, data):
        if self._inside:
            self.role_text += data


def create_duckdb_connection(logs_dir: str) -> duckdb.DuckDBPyConnection:
    """Connect to an in-memory DuckDB with a view per log table, plus the parsed links and roles."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{logs_dir}/{name}.parquet'")
    links = [
        {"fetch_id": fetch_id, "link_no": link_no, "link": link}
        for fetch_id, _, html in conn.sql("FROM index_pages").fetchall()
        for link_no, link in enumerate(HeroPageParser(html).links, 1)
    ]
    roles = [
        {"fetch_id": fetch_id, "url": url, "role_no": role_no, "role": role}
        for fetch_id, url, html in conn.sql("FROM hero_pages").fetchall()
        if (text := HeroPageParser(html).role_text) is not None
        for role_no, role in enumerate(text.split(" - "), 1)
    ]
    link_schema = pa.schema({"fetch_id": "int64", "link_no": "int32", "link": "string"})
    role_schema = pa.schema(
        {"fetch_id": "int64", "url": "string", "role_no": "int32", "role": "string"}
    )
    conn.register("parsed_links", pa.Table.from_pylist(links, link_schema))
    conn.register("parsed_roles", pa.Table.from_pylist(roles, role_schema))
    return conn


def run_query(logs_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over a log directory and return its rows."""
    with create_duckdb_connection(logs_dir) as conn:
        return conn.sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, logs_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the query's column names, types and rows, ignoring row order."""
    spark_type_names = {"integer": "int", "varchar": "string"}
    with create_duckdb_connection(logs_dir) as conn:
        expected = conn.sql(sql)
        dtypes = [
            spark_type_names.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, dtypes))
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_close, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def load_feature_matrix(
    logs_dir: str, name: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ascending match IDs, features (nulls as 0) and labels (-1 for an unknown winner)."""
    rows = run_query(
        logs_dir,
        f"""SELECT match_id, list(coalesce(feature_value, 0) ORDER BY feature_index),
                   coalesce(any_value(label), -1)
            FROM ({DENSE_FEATURES[name]}) GROUP BY match_id ORDER BY match_id""",
    )
    match_ids, features, labels = map(np.array, zip(*rows))
    return match_ids, features, labels


def _row_sort_key(row: tuple) -> list:
    rounded = (
        float(f"{value:.6g}") if isinstance(value, float) else value for value in row
    )
    return [(value is None, value) for value in rounded]


def _values_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
