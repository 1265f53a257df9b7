"""End-to-end jobs over a data folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns the result DataFrame.  Jobs that
write (tables, exports, layouts) write under a fresh folder inside the
session's checkpoint root and return what they wrote, read back.

The current version of each paper is computed from the ``papers`` table
with a partial aggregate.  One-shot jobs read it lazily: branches of one
plan share the same de-duplication shuffle (Spark reuses the identical
exchange), and a lost executor's share is recomputed from the source.  Jobs
that run several actions or iterate checkpoint it once to the shared
checkpoint folder instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators import closure, cocitation, communities, components, disruption, edges, history, impact, profile, ranking, related, sketches, two_hop
from citeloom.operators.layout import cluster_edges as write_clustered_edges
from citeloom.plans.paper_table import closure_from_paper_table as closure_from_table
from citeloom.plans.paper_table import load_papers_table as load_table
from citeloom.plans.paper_table import incremental_load as load_incrementally
from citeloom.plans.exports import closure_from_pairs as closure_from_exported_pairs
from citeloom.plans.exports import two_hop_pairs_export as export_two_hop_pairs
from citeloom.session import checkpoint_root, scratch_path
from citeloom.sources import jsonl, tagged
from citeloom.sources.lines import read_blocks as cut_blocks
from citeloom.sources.papers import current_papers, latest_per_id as latest_records, read_papers, reference_sets
from citeloom.sources.papers import version_conflicts as conflicting_versions
from citeloom.sources.table import pack_references as pack, scan_id_range as scan_range, write_bucketed


def papers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed paper records of the folder."""
    return read_papers(spark, f"{data_dir.rstrip('/')}/papers.parquet")


def dump_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tagged dump stored line by line (``file_name, line_no, text``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/dump_lines.parquet")


def json_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON-lines export stored line by line (``file_name, line_no, line``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/json_lines.parquet")


def current(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """Current papers of the folder; ``materialize`` checkpoints them."""
    cur = current_papers(papers_table(spark, data_dir))
    if materialize:
        checkpoint_root(spark)
        cur = cur.checkpoint()
    return cur


# -- versions and the paper table ---------------------------------------------

def latest_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paper's last loaded record, all columns unchanged."""
    return latest_records(papers_table(spark, data_dir))


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers loaded under several load sequence numbers, and whether their reference lists differ."""
    return conflicting_versions(papers_table(spark, data_dir))


def load_papers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current papers as the keyed table and return it."""
    return load_table(spark, papers_table(spark, data_dir), scratch_path(spark, "paper-table"))


def incremental_load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the papers to the keyed table in four load-sequence batches, resumably."""
    return load_incrementally(spark, papers_table(spark, data_dir), scratch_path(spark, "paper-table"), batches=4)


def scan_id_range(spark: SparkSession, data_dir: str, start: int = 1000, n: int = 50) -> DataFrame:
    """The first ``n`` current papers with id at least ``start``, in id order."""
    cur = current(spark, data_dir)
    return scan_range(cur.select("paper_id", "references"), start, n)


def pack_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current paper's references as one comma-joined text cell."""
    return pack(current(spark, data_dir))


def closure_from_paper_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed citations against listed ones, read from the keyed table."""
    return closure_from_table(spark, papers_table(spark, data_dir), scratch_path(spark, "paper-table"))


# -- edges ----------------------------------------------------------------------

def citation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The citation bag: one row per listed reference."""
    return edges.citation_edges(current(spark, data_dir))


def reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The citation bag turned round, from cited to citing paper."""
    return edges.reverse_edges(current(spark, data_dir))


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct citations of the current papers."""
    return edges.distinct_edges(current(spark, data_dir))


def cited_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cited id, the ascending list of its citers (repeats kept)."""
    return edges.cited_by(current(spark, data_dir))


def lookup_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference lists of every cited id; empty for ids without a paper."""
    return edges.lookup_references(current(spark, data_dir))


def cluster_edges(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Distinct citations written as range-clustered, sorted files, read back."""
    return write_clustered_edges(spark, current(spark, data_dir), scratch_path(spark, "clustered-edges"), files)


# -- two-hop paths ----------------------------------------------------------------

def two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two-step path over distinct citations with its middle paper."""
    return two_hop.two_hop_paths(current(spark, data_dir))


def two_hop_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-hop bag with middle paper, repeats multiplied."""
    return two_hop.two_hop_grouped(current(spark, data_dir))


def two_hop_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-hop bag without middle paper, from citations merged with a paper table
    that is stored in buckets of the cited id."""
    path = scratch_path(spark, "papers-by-id")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    return two_hop.two_hop_merge(write_bucketed(current(spark, data_dir), name, "paper_id", buckets, path))


def two_hop_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pairs joined by a two-step path."""
    return two_hop.two_hop_pairs(current(spark, data_dir))


def two_hop_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper, the ascending set of papers two steps away."""
    return two_hop.two_hop_sets(current(spark, data_dir))


def two_hop_pairs_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the two-hop pairs as ``a,c`` lines and return them read back."""
    return export_two_hop_pairs(spark, current(spark, data_dir, materialize=True), scratch_path(spark, "two-hop-pairs"))


def closure_from_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second stage: exported pairs that are direct citations, against listed references."""
    return closure_from_exported_pairs(spark, current(spark, data_dir, materialize=True), scratch_path(spark, "two-hop-pairs"))


# -- closure ---------------------------------------------------------------------------

def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``a, b, c`` with a→b, b→c and a→c."""
    return closure.closure_triplets(reference_sets(current(spark, data_dir)))


def closed_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct closed citations."""
    return closure.closed_citations(reference_sets(current(spark, data_dir)))


def closed_by_paper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper, the ascending set of its closed references."""
    return closure.closed_by_paper(reference_sets(current(spark, data_dir)))


def closure_witness_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each closed citation, how many middle papers close it."""
    return closure.closure_witness_counts(reference_sets(current(spark, data_dir)))


def closed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of closed citations."""
    return closure.closed_count(current(spark, data_dir))


def citation_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations counted as listed and as distinct pairs."""
    return closure.citation_total(current(spark, data_dir))


def closure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed citations, distinct citations and their ratio for the corpus."""
    return closure.closure_summary(current(spark, data_dir))


def paper_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper: closed and distinct citations and their ratio."""
    return closure.paper_closure(current(spark, data_dir))


def closure_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure per publication year: papers, sums, pooled and mean ratio."""
    return closure.closure_by_year(current(spark, data_dir))


def closure_by_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure grouped by the number of distinct references of the citing paper."""
    return closure.closure_by_out_degree(current(spark, data_dir))


def closure_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure per venue of the citing paper."""
    return closure.closure_by_venue(current_papers(papers_table(spark, data_dir), extra=("venue",)))


def closure_excluding_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus closure after removing self-citations."""
    return closure.closure_excluding_self(current(spark, data_dir))


# -- co-citation -------------------------------------------------------------------------

def co_reference_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper, every ordered pair of two different papers it cites."""
    return cocitation.co_reference_pairs(current(spark, data_dir))


def co_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ordered pair of papers, how many papers cite both."""
    return cocitation.co_citation_counts(current(spark, data_dir))


def co_citation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per citing year, unordered co-cited pairs and how many papers cite both."""
    return cocitation.co_citation_by_year(current(spark, data_dir))


def top_co_cited_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 pairs most often cited together, ranked."""
    return cocitation.top_co_cited_pairs(current(spark, data_dir), k=100)


def citation_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each citation b→c, how many papers cite both b and c."""
    return cocitation.citation_support(reference_sets(current(spark, data_dir)))


def related_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each paper, the ten papers that share most references with it."""
    return related.related_papers(current(spark, data_dir, materialize=True))


def suggested_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each paper, the ten works that most of its references cite and it doesn't."""
    return related.suggested_references(current(spark, data_dir))


# -- profiles and rankings ------------------------------------------------------------

def top_cited_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 papers with the most distinct citers, ranked."""
    return profile.top_cited_papers(current(spark, data_dir), k=100)


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ids are cited by exactly d distinct papers."""
    return profile.in_degree_distribution(current(spark, data_dir))


def out_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many papers cite exactly d distinct papers, zero included."""
    return profile.out_degree_distribution(current(spark, data_dir))


def citation_age_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per citing year: dated citations, mean age, forward citations."""
    return profile.citation_age_by_year(current(spark, data_dir))


def mutual_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of papers citing each other."""
    return profile.mutual_citations(current(spark, data_dir))


def citation_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of citation defects."""
    return profile.citation_quality_summary(current(spark, data_dir))


def author_h_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers, citations received and h-index of every author."""
    return impact.author_h_index(current_papers(papers_table(spark, data_dir), extra=("authors",)))


def venue_impact_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-year impact factor of every venue in every year."""
    return impact.venue_impact_by_year(current_papers(papers_table(spark, data_dir), extra=("venue",)))


def disruption_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether later work cites each paper instead of its references, or together with them."""
    return disruption.disruption_index(current(spark, data_dir, materialize=True))


def research_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers grouped into communities that cite each other far more than the rest."""
    return communities.research_communities(current(spark, data_dir, materialize=True))


def citation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each citation was first listed and when a later record dropped it."""
    return history.citation_history(papers_table(spark, data_dir))


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every paper and cited id."""
    return ranking.citation_pagerank(current(spark, data_dir, materialize=True))


def weakly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node with the smallest id of its undirected component."""
    return components.weakly_connected_components(current(spark, data_dir, materialize=True))


def citation_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers on citation cycles with their strongly connected component."""
    return components.citation_cycles(current(spark, data_dir, materialize=True))


# -- approximate answers --------------------------------------------------------------

def approx_closure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure estimated from a sample grown until its error is within 2%."""
    return sketches.approx_closure_summary(current(spark, data_dir, materialize=True))


def approx_distinct_cited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct cited ids."""
    return sketches.approx_distinct_cited(current(spark, data_dir))


def approx_heavy_cited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavily cited ids from a one-pass summary with bounded error."""
    return sketches.approx_heavy_cited(current(spark, data_dir, materialize=True))


def approx_two_hop_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct two-hop pairs."""
    return sketches.approx_two_hop_pair_count(current(spark, data_dir))


def approx_paper_closure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of the per-paper ratio."""
    return sketches.approx_paper_closure_quantiles(current(spark, data_dir))


# -- dump lines and JSON lines as stored tables ---------------------------------------------

def read_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank-line separated blocks of the stored dump lines."""
    return cut_blocks(dump_lines_table(spark, data_dir))


def read_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per dump block with string ids."""
    return tagged.read_tagged(dump_lines_table(spark, data_dir))


def read_tagged_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per dump block with 32-bit integer ids."""
    return tagged.read_tagged_int(dump_lines_table(spark, data_dir))


def merged_tagged_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One paper per dump id with the references of all its blocks pooled."""
    return tagged.merged_papers(tagged.read_tagged(dump_lines_table(spark, data_dir)))


def validate_tagged_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects of the tagged dump, written as a quarantine table."""
    return quarantine(spark, tagged.validate_tagged_dump(dump_lines_table(spark, data_dir)), "dump-defects")


def read_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per valid JSON line with string ids."""
    return jsonl.read_json(json_lines_table(spark, data_dir))


def read_json_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per valid JSON line with lower-cased UUID ids."""
    return jsonl.read_json_uuid(json_lines_table(spark, data_dir))


def validate_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects of the JSON-lines export, written as a quarantine table."""
    return quarantine(spark, jsonl.validate_json_lines(json_lines_table(spark, data_dir)), "json-defects")


def quarantine(spark: SparkSession, defects: DataFrame, name: str) -> DataFrame:
    """Write defect rows as a Parquet quarantine table and return it."""
    path = scratch_path(spark, name)
    defects.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no").write.parquet(path)
    return spark.read.parquet(path)



def closure_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-paper predicted closure ratio from a random forest, with held-out rows marked."""
    from citeloom.plans.model import closure_probability_model as fit_and_predict

    return fit_and_predict(current(spark, data_dir, materialize=True))
