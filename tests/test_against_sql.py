"""Each SQL-expressible job against DuckDB SQL stating the same result."""

import datetime
import os

import duckdb
import pytest
from citeloom.sources import papers, table
from citeloom.streaming import live

# The noisy copy of the tables (nulls, repeated rows, repeated keys) runs the
# queries whose input handling differs most.
ODD_CASES = [
    "closure_summary", "paper_closure", "closure_by_year", "citation_total", "latest_per_id",
    "version_conflicts", "citation_quality_summary", "cited_by", "incremental_load_upsert",
    "read_tagged", "validate_tagged_dump", "read_json", "validate_json_lines",
    "closed_citations", "two_hop_pairs", "load_papers_table", "read_json_uuid", "citation_support",
    "related_papers", "suggested_references", "author_h_index", "venue_impact_by_year", "citation_history", "disruption_index",
]


def normal(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def ordering(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(records):
    return sorted((tuple(normal(v) for v in r) for r in records), key=ordering)


def duckdb_over(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("papers", "dump_lines", "json_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_streaming_counts_sql_is_citer_counts():
    assert "citers" in live.CITER_COUNTS_SQL
