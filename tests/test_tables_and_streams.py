"""The keyed table, batch upserts with resume, and streams with restart."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import papers_frame
from citeloom.plans import paper_table
from citeloom.plans.paper_table import incremental_load, load_papers_table
from citeloom.sources.papers import current_papers
from citeloom.sources.table import (
    laid_out,
    PAPER_ROWS, pack_references, paper_table_rows, read_batches, read_papers_table, scan_id_range, unpack_references, write_batch,
)
from citeloom.streaming import ingest, live


def versions(spark):
    # Paper 1 corrected twice (the middle version arrives last), paper 2 copied.
    rows = [
        (1, 1, 2000, [5]), (2, 2, 2001, [1]), (3, 3, None, None), (1, 7, 2000, [5, 6]),
        (2, 2, 2001, [1]), (4, 5, 1999, [4, 4]), (1, 6, 2000, [9]),
    ]
    return spark.createDataFrame(rows, "paper_id bigint, load_seq bigint, year int, references array<bigint>")


def expected_table():
    return {1: ([5, 6], 2000), 2: ([1], 2001), 3: ([], None), 4: ([4, 4], 1999)}


def as_dict(df):
    return {r.paper_id: (list(r.references or []), r.year) for r in df.collect()}


def batches_of(spark, root):
    return {r.batch for r in read_batches(spark, root, PAPER_ROWS).select("batch").distinct().collect()}


def test_a_load_replaces_the_one_before(spark, tmp_dir):
    root = os.path.join(tmp_dir, "t")
    assert read_papers_table(spark, root).count() == 0
    assert as_dict(load_papers_table(spark, versions(spark), root)) == expected_table()
    assert sorted(as_dict(load_papers_table(spark, versions(spark).where("paper_id < 3"), root))) == [1, 2]
    assert sorted(as_dict(read_papers_table(spark, root))) == [1, 2]


def test_a_load_that_fails_leaves_the_table_as_it_was(spark, tmp_dir):
    root = os.path.join(tmp_dir, "t")
    load_papers_table(spark, versions(spark), root)
    broken = versions(spark).withColumn("year", F.when(F.col("paper_id") == 4, F.raise_error(F.lit("stopped for the test"))).otherwise(F.col("year")))
    with pytest.raises(Exception, match="stopped for the test"):
        load_papers_table(spark, broken.withColumn("year", F.col("year").cast("int")), root)
    assert as_dict(read_papers_table(spark, root)) == expected_table()


def test_incremental_load_any_split_and_resume(spark, tmp_dir):
    papers = versions(spark)
    for batches in (1, 2, 7):
        root = os.path.join(tmp_dir, f"b{batches}")
        assert as_dict(incremental_load(spark, papers, root, batches=batches)) == expected_table()
    # A rerun over the same table finds nothing to load and changes nothing.
    root = os.path.join(tmp_dir, "b2")
    before = batches_of(spark, root)
    assert as_dict(incremental_load(spark, papers, root, batches=2)) == expected_table()
    assert batches_of(spark, root) == before and len(before) == 2


def test_a_batch_written_twice_changes_nothing(spark, tmp_dir):
    root = os.path.join(tmp_dir, "t")
    load_papers_table(spark, versions(spark), root)
    batch = paper_table_rows(versions(spark).where("load_seq <= 5"))
    for _ in range(2):  # older records than the table has
        write_batch(batch, root, "paper_id", "late")
        assert as_dict(read_papers_table(spark, root)) == expected_table()
        assert batches_of(spark, root) == {"load", "late"}


def test_scan_pack_unpack(spark):
    cur = current_papers(papers_frame(spark, {5: [1, 2], 3: [], 9: [9, 9], 7: None}))
    assert [r.paper_id for r in scan_id_range(cur, 4, 2).collect()] == [5, 7]
    packed = {r.paper_id: r.packed for r in pack_references(cur).collect()}
    assert packed == {5: "1,2", 3: "", 9: "9,9", 7: ""}
    messy = spark.createDataFrame([(5, ",1,,2,"), (3, ","), (9, "9,9")], "paper_id bigint, packed string")
    assert {r.paper_id: r.references for r in unpack_references(messy).collect()} == {5: [1, 2], 3: [], 9: [9, 9]}


def test_paper_stream_restart_gives_same_table(spark, tmp_dir):
    source = os.path.join(tmp_dir, "source")
    versions(spark).repartitionByRange(4, "load_seq").write.parquet(source)
    table, check = os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "check")
    # Two runs on one checkpoint: the second resumes and finds nothing new.
    for _ in range(2):
        query = ingest.ingest_papers(spark, source, table, check, max_files_per_trigger=1)
        query.awaitTermination()
    assert as_dict(read_papers_table(spark, table)) == expected_table()


def test_streamed_citation_counts_follow_corrections(spark, tmp_dir):
    source = os.path.join(tmp_dir, "source")
    versions(spark).repartitionByRange(3, "load_seq").write.parquet(source)
    counts = os.path.join(tmp_dir, "counts")
    query = live.track_citation_counts(
        spark, source, os.path.join(tmp_dir, "table"), counts, os.path.join(tmp_dir, "check"), max_files_per_trigger=1
    )
    query.awaitTermination()
    got = {r.paper_id: r.citers for r in live.citation_counts(spark, counts).collect()}
    assert got == {5: 1, 6: 1, 1: 1, 4: 1}


def test_bucketed_table_side_is_not_shuffled(spark, tmp_dir):
    from citeloom.operators.edges import citation_edges
    from citeloom.sources.table import write_bucketed

    cur = current_papers(versions(spark))
    stored = write_bucketed(cur, "papers_by_id", "paper_id", 4, path=os.path.join(tmp_dir, "bucketed"))
    hops = citation_edges(cur).select("src", F.col("dst").alias("paper_id")).repartition(4, "paper_id")
    joined = hops.join(stored.select("paper_id", "references"), "paper_id")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # The join's second child (the stored table) is read bucketed, with no exchange.
    lines = plan.splitlines()
    join_line = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    indent = lines[join_line].index("+-") + 3
    table_side = next(i for i in range(len(lines) - 1, join_line, -1) if lines[i][indent:indent + 2] == "+-")
    assert "Bucketed: true" in "\n".join(lines[table_side:])
    assert not any("Exchange" in line for line in lines[table_side:])
    # Citations to papers with a row: 2 -> 1 and paper 4's two references to itself.
    assert sorted((r.src, r.paper_id) for r in joined.collect()) == [(2, 1), (4, 4), (4, 4)]


def test_streamed_closure_summary_tracks_corrections(spark, tmp_dir):
    from citeloom.operators.closure import closure_summary

    # Paper 10 first closes 10 -> 12 through 11, then a correction drops 11;
    # paper 11 is later corrected to stop citing 12.
    rows = [
        (10, 1, 2000, [11, 12]), (11, 2, 1999, [12]), (12, 3, 1998, []), (13, 4, 2001, [10, 11, 12]),
        (10, 5, 2000, [12, 13]), (11, 6, 1999, [13]), (14, 7, None, [14, 10]),
    ]
    papers = spark.createDataFrame(rows, "paper_id bigint, load_seq bigint, year int, references array<bigint>")
    source = os.path.join(tmp_dir, "source")
    papers.repartitionByRange(4, "load_seq").write.parquet(source)
    summary = os.path.join(tmp_dir, "summary")
    query = live.track_closure_summary(
        spark, source, os.path.join(tmp_dir, "table"), summary, os.path.join(tmp_dir, "check"), max_files_per_trigger=1
    )
    query.awaitTermination()
    got = live.latest_summary(spark, summary).first()
    expected = closure_summary(current_papers(papers)).first()
    assert (got.closed, got.total) == (expected.closed, expected.total)


def test_incremental_load_resumes_after_a_stop(spark, tmp_dir, monkeypatch):
    papers = versions(spark)
    root = os.path.join(tmp_dir, "resume")
    applied = []

    def stopping(rows, root, key, batch):
        if len(applied) == 2:
            applied.append("stop")
            raise RuntimeError("stopped for the test")
        applied.append(batch)
        write_batch(rows, root, key, batch)

    monkeypatch.setattr(paper_table, "write_batch", stopping)
    with pytest.raises(RuntimeError):
        incremental_load(spark, papers, root, batches=4)
    assert paper_table.last_loaded(spark, root) == 3
    assert as_dict(incremental_load(spark, papers, root, batches=2)) == expected_table()
    # Two batches before the stop, two after; none repeated.
    applied.remove("stop")
    assert len(applied) == len(set(applied)) == 4 and applied == sorted(applied) and batches_of(spark, root) == set(applied)


def test_a_replayed_micro_batch_changes_no_count(spark, tmp_dir):
    """A stop after the tables were written, before the stream noted it, runs the micro-batch again."""
    source, check = os.path.join(tmp_dir, "source"), os.path.join(tmp_dir, "check")
    versions(spark).repartitionByRange(3, "load_seq").write.parquet(source)
    places = [os.path.join(tmp_dir, name) for name in ("table", "counts", "summary-table", "summary")]
    for run in range(2):
        live.track_citation_counts(spark, source, *places[:2], f"{check}-1", max_files_per_trigger=1).awaitTermination()
        live.track_closure_summary(spark, source, *places[2:], f"{check}-2", max_files_per_trigger=1).awaitTermination()
        got = {r.paper_id: r.citers for r in live.citation_counts(spark, places[1]).collect()}
        assert got == {5: 1, 6: 1, 1: 1, 4: 1}
        assert tuple(live.latest_summary(spark, places[3]).first())[:2] == (1, 4)
        if run == 0:
            for k in "12":
                for name in ("2", ".2.crc"):
                    os.remove(f"{check}-{k}/commits/{name}")


def test_rounds_shuffle_only_the_other_side_of_a_laid_out_table(spark):
    edges = laid_out(spark.range(500).select((F.col("id") % 50).alias("u"), F.col("id").alias("v")), "u", "some-edges")
    labels = spark.range(40).select(F.col("id").alias("u"), (F.col("id") + 1).alias("label"))
    joined = edges.join(labels.hint("merge"), "u")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert joined.agg(F.count("*"), F.sum("label")).first() == (400, 10 * sum(range(1, 41)))
