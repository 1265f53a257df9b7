"""Loads lose no record, keep files apart and accept only whole JSON objects.

All rows and lines are made up for the tests; some are deliberately broken.
"""

import os

import pytest
from pyspark.sql import functions as F

from citeloom.operators.cocitation import top_co_cited_pairs
from citeloom.operators.components import citation_cycles
from citeloom.operators.ranking import citation_pagerank
from citeloom.plans.paper_table import incremental_load, last_loaded, load_papers_table
from citeloom.sources.lines import read_text_lines
from citeloom.sources.table import read_papers_table
from citeloom.sources.tagged import read_tagged
from citeloom.streaming.ingest import PAPERS_SCHEMA, ingest_papers

UUID = "0123abcd-0000-4000-8000-0000000000a1"


def papers(spark, *ids_and_seqs):
    rows = spark.createDataFrame(ids_and_seqs, "paper_id bigint, load_seq bigint")
    return rows.withColumns({"year": F.lit(2000), "references": F.array(F.lit(1).cast("bigint"))})


def ids(df):
    return sorted(r.paper_id for r in df.collect())


def test_a_record_just_above_the_last_load_is_not_skipped(spark, tmp_dir):
    root = f"{tmp_dir}/t"
    incremental_load(spark, papers(spark, (1, 1), (2, 2)), root, batches=4)
    assert last_loaded(spark, root) == 2
    assert ids(incremental_load(spark, papers(spark, (1, 1), (2, 2), (3, 3)), root, batches=4)) == [1, 2, 3]


def test_a_loaded_table_takes_updates_and_streams(spark, tmp_dir):
    root = f"{tmp_dir}/t"
    load_papers_table(spark, papers(spark, (1, 100), (2, 200)), root)
    assert ids(incremental_load(spark, papers(spark, (3, 300)), root)) == [1, 2, 3]
    arriving = spark.createDataFrame([(99, 400)], "paper_id bigint, load_seq bigint")
    columns = [part.split(" ") for part in PAPERS_SCHEMA.split(", ")]
    arriving = arriving.select(*[(F.col(n) if n in arriving.columns else F.lit(None)).cast(t).alias(n) for n, t in columns])
    arriving.write.parquet(f"{tmp_dir}/in")
    for run in ("first", "second"):  # another checkpoint starts its own count of batches
        ingest_papers(spark, f"{tmp_dir}/in", root, f"{tmp_dir}/{run}").awaitTermination()
        assert ids(read_papers_table(spark, root)) == [1, 2, 3, 99]


def test_files_of_one_name_in_two_folders_stay_apart(spark, tmp_dir):
    for year, text in (("2010", "#index1\n#%5"), ("2011", "#index2\n#%6")):
        os.makedirs(f"{tmp_dir}/d/{year}")
        with open(f"{tmp_dir}/d/{year}/part.txt", "w") as file:
            file.write(text)
    for path in (f"{tmp_dir}/d/2010", f"{tmp_dir}/d/*"):
        found = {r.id: list(r.references) for r in read_tagged(read_text_lines(spark, path)).collect()}
        assert found == ({"1": ["5"]} if path.endswith("2010") else {"1": ["5"], "2": ["6"]})


def test_file_names_are_paths_below_the_shared_folder(spark, tmp_dir):
    for name in ("a.txt", "x/a.txt"):
        os.makedirs(os.path.dirname(f"{tmp_dir}/n/{name}"), exist_ok=True)
        with open(f"{tmp_dir}/n/{name}", "w") as file:
            file.write("one\ntwo\n")
    found = read_text_lines(spark, [f"{tmp_dir}/n/a.txt", f"{tmp_dir}/n/x/a.txt"]).collect()
    assert sorted((r.file_name, r.line_no) for r in found) == [("a.txt", 1), ("a.txt", 2), ("x/a.txt", 1), ("x/a.txt", 2)]
    assert {r.file_name for r in read_text_lines(spark, f"{tmp_dir}/n/x").collect()} == {"a.txt"}


def test_pairs_of_a_long_reference_list(spark):
    paper = spark.range(1).select(F.col("id").alias("paper_id"), F.sequence(F.lit(1), F.lit(3000)).cast("array<bigint>").alias("references"))
    assert top_co_cited_pairs(paper, 2).count() == 2


def lines(spark, *texts):
    return spark.createDataFrame([("f", k, text) for k, text in enumerate(texts)], "file_name string, line_no bigint, line string")


def test_a_lone_carriage_return_ends_no_line(spark, tmp_dir):
    text = "#index1\r\n#%2\r#%3\r\n\r\n#index4\n"
    with open(f"{tmp_dir}/a.txt", "w", newline="") as file:
        file.write(text)
    stored = spark.createDataFrame([("a.txt", k, line) for k, line in enumerate(text.split("\n")[:-1], 1)], "file_name string, line_no bigint, text string")
    for df in (stored, read_text_lines(spark, f"{tmp_dir}/a.txt")):
        assert sorted((r.id, list(r.references)) for r in read_tagged(df).collect()) == [("1", ["2\r#%3"]), ("4", [])]


def test_unfinished_graph_results_are_errors(spark):
    ring = spark.createDataFrame([(k, 1, 2000, [k % 4 + 1, 1]) for k in range(1, 5)], "paper_id bigint, load_seq bigint, year int, references array<bigint>")
    with pytest.raises(RuntimeError):
        citation_pagerank(ring, max_iterations=1)
    with pytest.raises(RuntimeError):
        citation_cycles(ring, max_rounds=1)
