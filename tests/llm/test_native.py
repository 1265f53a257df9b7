"""Tool calls and secrets, on small rows; every call, key and name is made up."""

import json

from pyspark.sql import Observation
from pyspark.sql import functions as F

from citeloom.llm import secret_scan, tool_calls

CALLS = "conv_id bigint, call_id string, turn bigint, name string, arguments string, after string"
RESULTS = "conv_id bigint, call_id string, turn bigint, content string"
SCHEMAS = "name string, parameter string, type string, required boolean"


def test_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, "a", 5, "add", '{"y": 2, "x": 1}', "b"), (1, "b", 7, "add", '{"x": "1"}', "c"), (1, "c", 3, "add", '{"x":1,"z":null} {}', None),
        (1, "d", 1, "none", "{}", "e"), (1, "e", 1, "add", '{"x":1,"q":1}', "d"), (1, "f", 2, "add", None, "gone"),
        (1, "a", 5, "add", '{"y": 2, "x": 1}', "b"), (None, "a", 1, "add", "{}", None), (2, "a", 1, "add", '{"x":3}', None),
    ]
    results = [(1, "a", 6, "3"), (1, "b", 8, None), (1, "c", 1, "x"), (1, "z", 9, "lost"), (2, "a", 2, "é")]
    schemas = [("add", "x", "integer", True), ("add", "y", "number", None)]
    found = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(
        spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), spark.createDataFrame(schemas, SCHEMAS)).collect()}
    assert {key: r.depth for key, r in found.items()} == {
        (1, "a"): 2, (1, "b"): 1, (1, "c"): 0, (1, "d"): None, (1, "e"): None, (1, "f"): 0, (1, "z"): None, (2, "a"): 0}
    assert {key[1]: r.errors for key, r in found.items() if key[0] == 1} == {
        "a": [], "b": ["wrong type for x"], "c": ["result before call", "arguments are not an object"],
        "d": ["no result", "circular order", "unknown tool"], "e": ["no result", "circular order", "unknown q"],
        "f": ["no result", "arguments are not an object"], "z": ["result without call"]}
    assert found[1, "a"].json == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert all(json.loads(r.json)["id"] == r.call_id for r in found.values())


def test_no_calls(spark):
    empty = tool_calls.link_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), spark.createDataFrame([], SCHEMAS))
    assert empty.count() == 0


def test_long_chain_of_calls(spark):
    calls = spark.createDataFrame([(1, f"c{k}", k, "t", "{}", f"c{k - 1}" if k else None) for k in range(70)], CALLS)
    assert {r.call_id: r.depth for r in tool_calls.call_depths(calls).collect()} == {f"c{k}": k for k in range(70)}


def made_up_key(k):
    return "".join("0123456789abcdef"[(k * 7919 + j * j * 31 + j * k) % 16] for j in range(40))


def test_false_finds_are_told_from_secrets(spark):
    # A session in which a metric was observed can't be sent to executors.
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    texts = [(k, f'set token = "{made_up_key(k)}" now' if k % 2 else f"see commit id {made_up_key(k)} for more", "src/app.py") for k in range(200)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, source string")
    known = secret_scan.candidates(docs.where("doc_id < 120"))
    labelled = known.withColumn("label", (known.doc_id % 2).cast("int"))
    odd = spark.createDataFrame([(900, None, None), (901, "", "x"), (902, made_up_key(3) * 2000, None)], docs.schema)
    found = secret_scan.find_secrets(docs.where("doc_id >= 120").union(odd), labelled).collect()
    fresh = [r for r in found if r.doc_id < 900]
    assert len(fresh) == 80 and sum(r.is_secret == bool(r.doc_id % 2) for r in fresh) >= 76
    assert [(r.doc_id, r.length) for r in found if r.doc_id >= 900] == [(902, 80_000)]
    assert secret_scan.train(labelled.where("label = 1")) is None
    unknown = secret_scan.find_secrets(docs, labelled.where("label = 1")).collect()
    assert len(unknown) == 200 and not any(r.is_secret for r in unknown)
