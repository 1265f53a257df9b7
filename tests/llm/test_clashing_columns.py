"""Operators that keep the columns of documents, on rows whose other columns are named like those used inside."""

import pytest
from pyspark.sql import functions as F

from citeloom.llm import decontamination, language, near_duplicates

NAMES = ["_id", "_hash", "_found", "_kept", "_cut_text", "_text", "_dropped", "row", "group", "id", "hash", "found", "cut", "a.b"]
LONG = "one two three four five six seven eight nine ten eleven twelve"


def documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    return docs.select("*", *[F.lit(name).alias(name) for name in NAMES])


@pytest.mark.parametrize("work", [
    language.drop_undetermined, near_duplicates.drop_near_duplicates,
    lambda docs: decontamination.remove_contamination(docs, docs.sparkSession.createDataFrame([("x", "nothing of that kind")], "item_id string, text string")),
    lambda docs: decontamination.remove_contamination(docs, docs.sparkSession.createDataFrame([("x", "one two three")], "item_id string, text string"), remove="spans"),
])
def test_columns_come_through(spark, work):
    docs = documents(spark, [(1, LONG, "en"), (2, "der Hund und die Katze gehen durch die Stadt", "de"), (3, None, "en")])
    found = work(docs)
    assert found.columns[:len(docs.columns)] == docs.columns
    rows = found.collect()
    assert {r.doc_id for r in rows} >= {1, 2}
    assert all(r[name] == name for r in rows for name in NAMES)


def test_one_row_of_a_group_stays_whatever_its_ids(spark):
    near = LONG * 3 + " thirteen"
    rows = [(None, LONG * 3, "x")] * 3 + [(7, "a b c d e f " * 9, "x"), (7, "a b c d e f " * 9 + "g", "x")]
    rows += [(9, "k l m n o p " * 9, "x"), (None, "k l m n o p " * 9, "x"), (None, near, "x"), (10, None, "x"), (10, None, "x"), (11, "", "x")]
    kept = near_duplicates.drop_near_duplicates(documents(spark, rows)).select("doc_id", F.substring("text", 1, 1).alias("c")).collect()
    assert sorted(((r.doc_id or 0), r.c or "") for r in kept) == [(0, "o"), (7, "a"), (9, "k"), (10, ""), (10, ""), (11, "")]
