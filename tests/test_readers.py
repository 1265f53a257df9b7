"""Tagged dumps, JSON lines and line numbering read from real files."""

import os

import pytest
from citeloom.plans import dumps
from citeloom.sources import tagged
from citeloom.sources.lines import read_blocks, read_text_lines

# A made-up tagged dump: duplicate and empty references, a tag quoted inside
# an abstract, two #index lines, an empty year, a block without id and runs
# of blank lines.
SAMPLE = """#*First paper
#@Ada Example,Bo Sample
#t2001
#cSome Venue
#index1
#%2
#%2
#%3
#%
#!An abstract that mentions #index9 mid-line.


#index7
#index2
#t
#%3

#*No id here
#%1

#index3
#t1999
"""


def write(folder, name, text, newline="\n"):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as handle:
        handle.write(text.replace("\n", newline))
    return path


def test_tagged_sample(spark, tmp_dir):
    write(tmp_dir, "a.txt", SAMPLE)
    records = {r.id: r for r in tagged.read_tagged(read_text_lines(spark, tmp_dir)).collect()}
    assert set(records) == {"1", "2", "3"}
    assert records["1"].references == ["2", "2", "3"] and records["1"].year == 2001
    assert records["2"].references == ["3"] and records["2"].year is None
    assert records["3"].references == [] and records["3"].year == 1999
    result = dumps.closure_from_tagged(spark, tmp_dir).first()
    assert (result.closed, result.total) == (1, 3)


def test_crlf_and_no_final_newline_give_the_same_records(spark, tmp_dir):
    plain = os.path.join(tmp_dir, "plain")
    crlf = os.path.join(tmp_dir, "crlf")
    os.makedirs(plain)
    os.makedirs(crlf)
    write(plain, "a.txt", SAMPLE.rstrip("\n"))
    write(crlf, "a-5.txt", SAMPLE, newline="\r\n")

    def parsed(folder):
        return sorted((r.id, tuple(r.references), r.year) for r in tagged.read_tagged(read_text_lines(spark, folder)).collect())

    assert parsed(plain) == parsed(crlf)


def test_int_ids(spark, tmp_dir):
    # Made-up blocks with unreadable and out-of-range ids and references.
    text = "#index007\n#%x\n#%2147483648\n#%8\n\n#index8\n#%007\n\n#index 9\n#%8\n"
    write(tmp_dir, "a.txt", text)
    lines = read_text_lines(spark, tmp_dir)
    records = {r.id: r.references for r in tagged.read_tagged_int(lines).collect()}
    assert records == {7: [8], 8: [7]}
    with pytest.raises(Exception):
        tagged.read_tagged_int(lines, strict=True).collect()
    result = dumps.closure_from_tagged(spark, tmp_dir, id_type="int").first()
    assert (result.closed, result.total) == (0, 2)


def test_line_numbers_and_blocks_do_not_depend_on_splits(spark, tmp_dir):
    blocks = [f"#index{i}\n" + "".join(f"#%{(i * 7 + k) % 50}\n" for k in range(i % 5)) for i in range(400)]
    text = "\n\n".join(blocks)
    write(tmp_dir, "big.txt", text)
    expected = text.split("\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
        lines = read_text_lines(spark, tmp_dir)
        assert lines.rdd.getNumPartitions() > 4
        got = sorted((r.line_no, r.text) for r in lines.collect())
        assert got == [(i + 1, t) for i, t in enumerate(expected[: len(got)])]
        cut = {(r.first_line_no, r.block) for r in read_blocks(lines, chunk_rows=16).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    whole = {(r.first_line_no, r.block) for r in read_blocks(read_text_lines(spark, tmp_dir)).collect()}
    assert cut == whole and len(whole) == 400


def test_blocks_from_stored_lines_keep_line_numbers(spark):
    rows = [("f", 10, "#index1"), ("f", 12, "#%2"), ("f", 20, ""), ("f", 21, ""), ("f", 30, "#index2\r"), ("g", 5, "#index3")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, text string")
    got = sorted(tuple(r) for r in read_blocks(lines, chunk_rows=4).collect())
    assert got == [("f", 10, "#index1\n#%2"), ("f", 30, "#index2"), ("g", 5, "#index3")]


def test_validate_tagged_dump(spark):
    rows = [
        ("f", 1, "#index1"), ("f", 2, "#index2"), ("f", 3, "#%"), ("f", 4, "#%x"), ("f", 5, ""),
        ("f", 6, "#*no id"), ("f", 7, ""), ("f", 8, "#index12 "), ("f", 9, "#%5"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, text string")
    got = sorted(tuple(r) for r in tagged.validate_tagged_dump(lines).collect())
    assert got == [
        ("f", 2, "two_ids"), ("f", 3, "empty_reference"), ("f", 4, "bad_int_reference"),
        ("f", 6, "no_id"), ("f", 8, "bad_int_id"),
    ]


# Made-up JSON-lines export: upper-case UUIDs, a missing id, a null list, a
# numeric id, a truncated line and a blank line.
JSON_SAMPLE = [
    '{"id": "00000000-0000-0000-0000-00000000000a", "year": 2001, "title": "t", '
    '"references": ["00000000-0000-0000-0000-00000000000B", "00000000-0000-0000-0000-00000000000c"]}',
    '{"id": "00000000-0000-0000-0000-00000000000b", "references": ["00000000-0000-0000-0000-00000000000c"]}',
    '{"id": "00000000-0000-0000-0000-00000000000c"}',
    '{"references": ["00000000-0000-0000-0000-00000000000a"]}',
    '{"id": "00000000-0000-0000-0000-00000000000d", "references": null, "year": "1999"}',
    '{"id": 12, "references": ["x"]}',
    '{"id": "not-a-uuid", "references": ["00000000-0000-0000-0000-00000000000a"]',
    "",
]


def json_lines(spark):
    rows = [("e.jsonl", i + 1, line) for i, line in enumerate(JSON_SAMPLE)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
