"""One entry point reads every input form into paper records."""

import os

import pytest

from citeloom.__main__ import main


def write(folder, name, text):
    with open(os.path.join(folder, name), "w") as handle:
        handle.write(text)


def test_command_line(spark, tmp_dir, capsys):
    # Made-up dump: 1 cites 2 and 3, 2 cites 3.
    dump, line = os.path.join(tmp_dir, "dump"), os.path.join(tmp_dir, "line")
    os.mkdir(dump)
    write(dump, "a.txt", "#index1\n#%2\n#%3\n\n#index2\n#%3\n")
    main(["closure", dump, "--id-type", "int", "--output", line])
    assert capsys.readouterr().out == "(1,3)\n"
    assert [r.value for r in spark.read.text(line).collect()] == ["(1,3)"]
    main(["load", dump, os.path.join(tmp_dir, "table")])
    assert capsys.readouterr().out == "2 records\n"


def test_closure_of_typed_records_counts_the_latest(spark, tmp_dir, capsys):
    path = os.path.join(tmp_dir, "papers")
    rows = [(1, 1, [9]), (1, 2, [2, 3]), (2, 1, [3]), (3, 1, None)]
    spark.createDataFrame(rows, "paper_id bigint, load_seq bigint, references array<bigint>").write.parquet(path)
    main(["closure", path, "--format", "parquet"])
    assert capsys.readouterr().out == "(1,3)\n"
