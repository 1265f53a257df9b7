"""Citation edges and the indexes built directly on them.

Inputs are *current* papers (``paper_id, references, year``, one row per
paper; see ``citeloom.sources.papers.current_papers``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.ids import empty_if_null
from citeloom.sources.papers import CURRENT_PAPERS_SQL, reference_sets


def citation_edges(current: DataFrame) -> DataFrame:
    """The citation bag: one ``src, dst`` row per listed reference, repeats kept."""
    return current.select(F.col("paper_id").alias("src"), F.explode("references").alias("dst"))


def reverse_edges(current: DataFrame) -> DataFrame:
    """The citation bag turned round: ``src`` is the cited id, ``dst`` the citing paper."""
    return current.select(F.explode("references").alias("src"), F.col("paper_id").alias("dst"))


def distinct_edges(current: DataFrame) -> DataFrame:
    """The citation set ``E``: distinct ``src, dst`` pairs.

    De-duplicated inside each paper's list, which is enough because each
    paper has one row: no shuffle is needed.
    """
    return reference_sets(current).select(F.col("paper_id").alias("src"), F.explode("refs").alias("dst"))


def cited_by(current: DataFrame) -> DataFrame:
    """Inverted index: each cited id with the ascending list of its citers,
    one entry per listing.  Partial aggregation builds the lists map-side;
    the output row of a hub holds all of its citers by definition."""
    return (
        citation_edges(current)
        .where(F.col("dst").isNotNull())
        .groupBy(F.col("dst").alias("paper_id"))
        .agg(F.sort_array(F.collect_list("src")).alias("cited_by"))
    )


def lookup_references(current: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Reference lists for requested ids (``paper_id`` column); an id without a
    paper row gets an empty list.  Default requests: every cited id.

    The requests are distinct ids and the papers are unique per id, so the
    left join has no hot key on either side.
    """
    if requests is None:
        requests = citation_edges(current).where(F.col("dst").isNotNull()).select(F.col("dst").alias("paper_id")).distinct()
    found = current.select("paper_id", "references")
    return requests.select("paper_id").join(found, "paper_id", "left").select(
        "paper_id", empty_if_null("references", "bigint").alias("references")
    )


# DuckDB SQL for the edge queries over a ``papers`` view.
CITATION_EDGES_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT src, dst FROM listed"""

REVERSE_EDGES_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT dst AS src, src AS dst FROM listed"""

DISTINCT_EDGES_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT src, dst FROM edges"""

CITED_BY_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT dst AS paper_id, list_sort(list(src)) AS cited_by FROM listed WHERE dst IS NOT NULL GROUP BY dst"""

LOOKUP_REFERENCES_SQL = "WITH " + CURRENT_PAPERS_SQL + """
SELECT r.paper_id, coalesce(p.refs, []::BIGINT[]) AS "references"
FROM (SELECT DISTINCT dst AS paper_id FROM listed WHERE dst IS NOT NULL) r
LEFT JOIN current_papers p ON p.paper_id = r.paper_id"""
