"""citeloom: citation-graph analytics as Spark DataFrame jobs.

The library loads bibliography data (typed paper records, tagged text dumps,
JSON-lines exports), keeps the latest version of every paper, and measures
how often a paper's direct citation is also reachable through one of its
other references ("closed" citations), for the corpus, per paper and per
year, together with the usual citation-graph reports around it.

Layout:

* ``citeloom.sources``    readers, parsers, the keyed paper table, sinks
* ``citeloom.functions``  column expressions shared by the readers
* ``citeloom.operators``  graph operators (edges, two-hop paths, closure, ...)
* ``citeloom.plans``      end-to-end jobs over a data folder
* ``citeloom.streaming``  Structured Streaming ingest and live reports
"""

__version__ = "0.1.0"
