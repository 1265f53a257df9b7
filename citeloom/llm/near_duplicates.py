"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact verification.

Texts with the same set of word shingles form one class.  Classes that agree on
a band of their MinHash signature are candidates.  Their signatures are compared
in batches: as soon as the posterior chance that the pair is similar enough
falls under the miss probability, the pair is dropped.  What survives is
verified on the full shingle sets.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from citeloom.llm.groups import bucket_links, shared_members
from citeloom.llm.tables import small_side, stored, table, whole_rows

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_WORD_CACHE = 300_000
_CHUNK = 4096
_LONGS = 8


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, width: int, hashes: dict | None = None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of a text.

    A-Z is lower-cased and words end at ASCII white space.  A text of fewer
    words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = _WordHashes() if hashes is None else hashes
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(width, len(ids))
    found = np.full(len(ids) - size + 1, size, np.uint64)
    for k in range(size):
        found = _mixed(found + ids[k:k + len(found)])
    return np.unique(found)


def signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """MinHash signature: the smallest value of each of ``length`` hash functions."""
    random = np.random.default_rng(7)
    offsets = random.integers(0, 2**32, length, np.uint32)[:, None]
    factors = (random.integers(0, 2**32, length, np.uint32) | np.uint32(1))[:, None]
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(length, 2**32 - 1, np.uint32)
    for start in range(0, len(small), _CHUNK):
        values = (small[start:start + _CHUNK] ^ offsets) * factors
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return lowest


def band_rows(similarity: float, length: int, miss: float) -> int:
    """Most rows a band may have for a pair of that similarity to share one but for chance ``miss``."""
    fits = [r for r in range(1, length + 1) if (1 - similarity**r) ** (length // r) <= miss]
    return max(fits, default=1)


def least_matches(similarity: float, length: int, batch: int, miss: float) -> list[int]:
    """For each batch end, the fewest matches at which a pair may still be similar enough.

    With a uniform prior the similarity after m matches in n comparisons is
    Beta(m + 1, n - m + 1) distributed; a pair goes when less than ``miss`` of
    that lies at ``similarity`` or above.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    bounds = []
    for n in range(batch, length + 1, batch):
        for m in range(n + 1):
            density = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[grid >= similarity].sum() / density.sum() >= miss:
                break
        bounds.append(m)
    return bounds


def _sketcher(width: int, length: int):
    @F.pandas_udf("n_shingles bigint, class string, signature array<int>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        hashes, rows = _WordHashes(), []
        for text in texts:
            shingles = shingle_set(text, width, hashes)
            rows.append(
                (len(shingles), xxhash.xxh3_128_hexdigest(shingles.tobytes()), signature(shingles, length).view(np.int32))
                if len(shingles) else (0, None, None)
            )
        return pd.DataFrame(rows, columns=["n_shingles", "class", "signature"])

    return sketch


def _pruner(bounds: list[int], batch: int):
    @F.pandas_udf("boolean")
    def likely(left: pd.Series, right: pd.Series) -> pd.Series:
        if not len(left):
            return pd.Series([], dtype=bool)
        a, b = np.stack(left.to_numpy()), np.stack(right.to_numpy())
        alive, matches = np.arange(len(a)), np.zeros(len(a), int)
        for k, least in enumerate(bounds):
            columns = slice(k * batch, (k + 1) * batch)
            matches[alive] += (a[alive, columns] == b[alive, columns]).sum(axis=1)
            alive = alive[matches[alive] >= least]
        kept = np.zeros(len(a), bool)
        kept[alive] = True
        return pd.Series(kept)

    return likely


def _exact(percent: int):
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        kept = []
        for x, y in zip(left, right):
            common = len(np.intersect1d(x, y, assume_unique=True))
            kept.append(100 * common >= percent * (len(x) + len(y) - common))
        return pd.Series(kept, dtype=bool)

    return similar


@F.pandas_udf(ArrayType(LongType()))
def _parities(sets: pd.Series) -> pd.Series:
    """For each of 512 parts, whether an odd number of a set's shingles falls in it, as bits of 8 longs."""
    odd = lambda shingles: np.bincount(np.asarray(shingles, np.int64) & (64 * _LONGS - 1), minlength=64 * _LONGS) & 1
    return pd.Series([np.packbits(odd(x).astype(np.uint8)).view(np.int64) for x in sets], dtype=object)


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
    length: int = 100, batch: int = 20, miss: float = 1e-4,
) -> DataFrame:
    """Groups of documents linked by Jaccard similarity of at least ``percent`` hundredths.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (whether that is the
    row's own id).  ``miss`` bounds the chance to overlook a similar pair, in
    the bands and again in the pruning.  A text without words links to nothing
    and is kept; so is a row without id unless its group has one with an id.
    Rows that repeat an id are judged each by its own text, which ``text_hash``
    tells apart; ``group`` is the same for all rows of a group, and null for texts
    without words.  Other columns are ignored.
    """
    similarity = percent / 100
    rows = band_rows(similarity, length, miss)
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(
        read.select("doc_id", F.xxhash64("text").alias("text_hash"), _sketcher(width, length)("text").alias("s"))
        .select("doc_id", "text_hash", "s.*"),
        "near-duplicate-sketches",
    )
    classes = stored(
        sketches.where("class is not null").groupBy("class")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("source"), F.first("signature").alias("signature")),
        "near-duplicate-classes",
    )
    bands = F.array(*[F.xxhash64(F.lit(k), F.slice("signature", k * rows + 1, rows)) for k in range(length // rows)])
    members = classes.select(F.col("class").alias("node"), F.explode(bands).alias("bucket"))
    likely, similar = _pruner(least_matches(similarity, length, batch, miss), batch), _exact(percent)

    @F.pandas_udf("array<bigint>")
    def shingles(texts: pd.Series) -> pd.Series:
        hashes = _WordHashes()
        return texts.map(lambda text: shingle_set(text, width, hashes).view(np.int64))

    folder = {}  # the sets of all candidates, once they are known

    def describe(nodes: DataFrame) -> DataFrame:
        """Adds each candidate's number of shingles, and of those that another candidate has too."""
        sources = stored(classes.join(nodes, F.col("class") == F.col("node")).select("node", "central", "source.*"), "candidate-sources")
        texts = read.withColumn("text_hash", F.xxhash64("text")).alias("t").join(
            small_side(sources).alias("s"),
            (F.col("t.text_hash") == F.col("s.text_hash")) & F.col("t.doc_id").eqNullSafe(F.col("s.doc_id")),
        )
        sets = stored(texts.select("node", "central", shingles("text").alias("set")).dropDuplicates(["node"]), "candidate-sets")
        folder["sets"] = sets.select("node", "set")
        owners = sets.select(F.xxhash64("node").alias("owner"), F.explode("set").alias("shingle"))
        alone = owners.groupBy("shingle").agg(F.count("*").alias("n"), F.min("owner").alias("owner")).where("n = 1")
        alone = alone.groupBy("owner").agg(F.count("*").alias("alone"))
        size = F.size("set").cast("bigint")
        about = F.struct(size.alias("n"), (size - F.coalesce("alone", F.lit(0))).alias("common"), _parities("set").alias("odd"))
        return sets.join(alone, F.xxhash64("node") == F.col("owner"), "left").select("node", "central", about.alias("about"))

    def possible(x: Column, y: Column) -> Column:
        """Whether two sets may be similar enough, by two bounds on what they have in common.

        It is at most what either shares with any other set.  And every part in
        which only one of them has an odd number of shingles holds a shingle that
        the other lacks.
        """
        x, y = x["about"], y["about"]
        both = x["n"] + y["n"]
        apart = reduce(Column.__add__, [F.bit_count(x["odd"][k].bitwiseXOR(y["odd"][k])) for k in range(_LONGS)])
        common = F.least(x["common"], y["common"])
        return (100 * common >= percent * (both - common)) & ((100 + percent) * (both - apart) >= 2 * percent * both)

    def with_both(pairs: DataFrame, frame: DataFrame, key: str, value: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(frame.select(F.col(key).alias(side), F.col(value).alias(f"{value}_{side}")), side)
        return pairs

    def verify(pairs: DataFrame) -> DataFrame:
        survivors = with_both(pairs, classes, "class", "signature").where(likely("signature_a", "signature_b")).select("a", "b")
        return with_both(stored(survivors, "likely-pairs"), folder["sets"], "node", "set").where(similar("set_a", "set_b")).select("a", "b")

    groups = bucket_links(shared_members(members), possible, verify, describe)
    ids = classes.select(F.col("class").alias("node"), "source.doc_id").join(groups, "node", "left")
    ids = ids.withColumn("root", F.coalesce("root", "node"))
    # A null id sorts first in a struct but is skipped by min().
    smallest = sketches.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    ids = ids.drop("doc_id").join(smallest.withColumnRenamed("class", "node"), "node")
    components = ids.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_class = stored(ids.join(components, "root").select(F.col("node").alias("class"), "component_id", F.col("root").alias("group")), "near-duplicate-groups")
    return sketches.join(of_class, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "text_hash", "group",
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    A null id comes last, and among rows of one id the text's hash decides.  Of rows
    that repeat both id and text one stays.  Texts without words all stay.
    """
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **options).where(F.col("group").isNotNull())
    rows = found.groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("n"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    first = rows.groupBy("group").agg(F.min(place).alias("first"), F.sum("n").alias("size")).where("size > 1")
    decided = rows.join(small_side(stored(first.select("group", "first"), "near-duplicate-firsts")), "group")
    decided = stored(
        decided.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), place.eqNullSafe(F.col("first")).alias("_kept")),
        "near-duplicate-decisions",
    )
    marked = whole_rows(docs, id=F.col(id_col), hash=F.xxhash64(text_col))
    marked = marked.join(small_side(decided), F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")), "left")
    repeated = marked.where("_kept").dropDuplicates(["id", "hash"])
    return marked.where("_kept is null").unionByName(repeated).select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents whose three-word shingles agree to 85 percent."""
    return near_duplicates(table(spark, data_dir, "documents"), width=3, percent=85)
