"""Files of clustered citations: how many, disjoint ranges, order inside."""

from pathlib import Path

import pyarrow.parquet as pq
from conftest import papers_frame

from citeloom.operators.layout import cluster_edges
from citeloom.sources.papers import current_papers


def test_clustered_files_hold_disjoint_sorted_ranges(spark, tmp_dir):
    graph = {paper: [(paper * 7 + k) % 500 for k in range(6)] for paper in range(500)}
    path = f"{tmp_dir}/edges"
    written = cluster_edges(spark, current_papers(papers_frame(spark, graph)), path, 4)
    files = []
    for part in Path(path).glob("part-*.parquet"):
        table = pq.read_table(part)
        files.append(list(zip(table["src"].to_pylist(), table["dst"].to_pylist())))
    files.sort()
    assert len(files) == 4 and all(rows == sorted(rows) for rows in files)
    assert all(low[-1][0] < high[0][0] for low, high in zip(files, files[1:]))
    assert written.count() == sum(map(len, files)) == len({(p, r) for p, refs in graph.items() for r in refs})
