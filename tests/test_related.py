"""Related papers, suggestions, histories and source reports against plain Python versions."""

import os
import random

import pytest

from citeloom.__main__ import main
from citeloom.operators.disruption import disruption_index
from citeloom.operators.history import citation_history, citations_at
from citeloom.operators.related import related_papers, suggested_references


def made_up_graph(seed):
    choose = random.Random(seed)
    popular = list(range(1, 9)) * 6 + list(range(9, 90))
    return {p: [choose.choice(popular) for _ in range(choose.randrange(7))] for p in range(1, 120)}


def frame(spark, graph):
    return spark.createDataFrame([(p, refs, 2000) for p, refs in graph.items()], "paper_id bigint, references array<bigint>, year int")


def first_ten(counts):
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:10]


@pytest.mark.parametrize("hubs", [0, 3, 10])
def test_related_papers_for_any_number_of_hubs(spark, hubs):
    graph = made_up_graph(hubs)
    expected = set()
    for p in graph:
        shared = {q: len(set(graph[p]) & set(graph[q])) for q in graph if q != p}
        expected |= {(p, q, n, rank) for rank, (q, n) in enumerate(first_ten(shared), 1) if n}
    # A split of a few bytes spreads every reference over several tasks.
    found = related_papers(frame(spark, graph), hubs=hubs, bytes_per_split=100)
    assert {tuple(r) for r in found.collect()} == expected


def test_suggestions(spark):
    graph = made_up_graph(5)
    expected = set()
    for p, refs in graph.items():
        counts = {}
        for via in set(refs):
            for c in set(graph.get(via, ())) - set(refs) - {p}:
                counts[c] = counts.get(c, 0) + 1
        expected |= {(p, c, n, rank) for rank, (c, n) in enumerate(first_ten(counts), 1)}
    assert {tuple(r) for r in suggested_references(frame(spark, graph)).collect()} == expected


@pytest.mark.parametrize("hubs", [0, 4])
def test_disruption_for_any_number_of_hubs(spark, hubs):
    graph = made_up_graph(9)
    years = {p: (None if p % 11 == 0 else 2000 + p * 7 % 9) for p in graph}
    expected = {}
    for f in graph:
        if years[f] is None:
            continue
        later = [set(graph[p]) for p in graph if years[p] is not None and years[p] > years[f]]
        refs = set(graph[f]) - {f}
        focal, both = sum(f in r and not r & refs for r in later), sum(f in r and bool(r & refs) for r in later)
        only = sum(f not in r and bool(r & refs) for r in later)
        expected[f] = (focal, both, only, (focal - both) / (focal + both + only) if focal + both + only else None)
    current = spark.createDataFrame([(p, refs, years[p]) for p, refs in graph.items()], "paper_id bigint, references array<bigint>, year int")
    assert {r.paper_id: tuple(r)[1:] for r in disruption_index(current, hubs=hubs, bytes_per_split=100).collect()} == expected


def test_any_past_graph_can_be_rebuilt(spark):
    choose = random.Random(2)
    rows = [(choose.randrange(1, 6), seq, 2000, choose.choice([None, [], [7, None, 7]]) or [choose.randrange(9) for _ in range(4)]) for seq in range(1, 40)]
    papers = spark.createDataFrame(rows + rows[:5], "paper_id bigint, load_seq bigint, year int, references array<bigint>")
    history = citation_history(papers).cache()
    for n in (0, 1, 7, 20, 39, 100):
        current = {p: refs for p, seq, _, refs in rows if seq <= n}
        assert sorted(tuple(r) for r in citations_at(history, n).collect()) == sorted((p, c) for p, refs in current.items() for c in {*refs} - {None})
    assert history.where("until_seq is null").count() == citations_at(history, 100).count()


def test_report_from_the_command_line(spark, tmp_dir, capsys):
    # Made-up dump: 1 cites 2 (twice) and 3, 2 cites 3; the second block of 2 replaces the first.
    os.mkdir(f"{tmp_dir}/dump")
    with open(f"{tmp_dir}/dump/a.txt", "w") as file:
        file.write("#index1\n#%2\n#%02\n#%3\n\n#index2\n#%9\n\n#index02\n#%3\n")
    main(["report", f"{tmp_dir}/dump", "--id-type", "int", "--output", f"{tmp_dir}/out"])
    assert capsys.readouterr().out == "Count: 1, Total: 4\n"
    assert spark.read.text(f"{tmp_dir}/out/papers-summary").first().value == "Count: 1, Total: 4"
    assert {r.id for r in spark.read.parquet(f"{tmp_dir}/out/papers-papers").collect()} == {"1", "2"}


def test_suggestions_are_counted_in_more_tasks_the_more_paths_there_are(spark):
    graph = made_up_graph(6)
    paths = sum(len(set(graph.get(via, ()))) for refs in graph.values() for via in set(refs))
    few, many = suggested_references(frame(spark, graph)), suggested_references(frame(spark, graph), paths_per_task=paths // 20)
    assert (few.rdd.getNumPartitions(), many.rdd.getNumPartitions()) == (1, 1 + paths // (paths // 20))
    assert sorted(many.collect()) == sorted(few.collect())
