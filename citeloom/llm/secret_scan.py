"""Secret scanning: key-like strings, and a random forest that removes false finds.

Candidates are long strings of letters and digits.  What they look like, the
words beside them and the path of their text tell keys from digests, addresses
and placeholders; the forest learns that from findings people have labelled.
Everything runs in built-in functions and Spark's own machine learning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.session import scratch_path

# Words that placeholders, identifiers and names are made of.
DICTIONARY = (
    "example", "sample", "test", "dummy", "fake", "demo", "default", "change", "your", "here", "insert", "replace", "value",
    "string", "secret", "token", "password", "key", "access", "private", "public", "user", "name", "admin", "account", "client",
    "server", "service", "data", "file", "path", "page", "image", "mail", "com", "org", "net", "http", "www", "index", "version",
    "config", "production", "staging", "local", "host", "port", "abc", "xyz", "foo", "bar",
)
_CANDIDATE = r"[A-Za-z0-9+/_=.@-]{%d,}+"
_MEASURES = ("length", "digits", "capitals", "variety", "transitions", "repeats", "hexadecimal", "dictionary")
_WORDS = ("before_2", "before_1", "after_1", "folder")


def candidates(docs: DataFrame, min_length: int = 16, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """(doc_id, path, word, candidate, before_2, before_1, after_1): every key-like string.

    A candidate has a letter and a digit; ``word`` is the number of the word that
    holds it, counting from 0, and the last columns are the words around that.
    """
    words = docs.select(F.col(id_col).alias("doc_id"), F.col(path_col).cast("string").alias("path"), F.split(text_col, r"\s+").alias("words"))
    like = lambda w: (F.length(w) >= min_length) & w.rlike("[0-9]") & w.rlike("[A-Za-z]")
    places = F.filter(F.transform("words", lambda w, k: F.when(like(w), k)), lambda k: k.isNotNull())
    around = lambda k: F.struct(
        k.alias("word"), F.get("words", k).alias("text"), F.get("words", k - 2).alias("before_2"),
        F.get("words", k - 1).alias("before_1"), F.get("words", k + 1).alias("after_1"),
    )
    found = words.withColumn("places", places).where(F.size("places") > 0)
    found = found.select("doc_id", "path", F.explode(F.transform("places", around)).alias("at")).select("doc_id", "path", "at.*")
    found = found.withColumn("candidate", F.explode(F.regexp_extract_all("text", F.lit(_CANDIDATE % min_length), F.lit(0)))).drop("text")
    return found.where(F.col("candidate").rlike("[0-9]") & F.col("candidate").rlike("[A-Za-z]"))


def _measured(found: DataFrame) -> DataFrame:
    """Adds the numbers and words by which the forest judges a candidate."""
    text = F.col("candidate")
    length = F.length(text)
    without = lambda pattern: (length - F.length(F.regexp_replace(text, pattern, ""))) / length
    classes = reduce(lambda c, step: F.regexp_replace(c, *step), [("[0-9]+", "0"), ("[a-z]+", "a"), ("[A-Z]+", "A")], text)
    plain = lambda word: F.coalesce(F.regexp_replace(F.lower(word), r"[^\p{L}=:]+", ""), F.lit(""))
    return found.withColumns({
        "length": length.cast("double"),
        "digits": without("[0-9]"),
        "capitals": without("[A-Z]"),
        "variety": F.size(F.array_distinct(F.split(text, ""))) / length,
        "transitions": F.length(classes) / length,
        "repeats": (length - F.length(F.regexp_replace(text, r"(.)\1+", "$1"))) / length,
        "hexadecimal": text.rlike("^[0-9A-Fa-f]+$").cast("double"),
        "dictionary": without("(?i)" + "|".join(DICTIONARY)),
        **{word: plain(F.col(word)) for word in _WORDS[:3]},
        "folder": F.coalesce(F.regexp_extract(F.lower("path"), "^(.*?)/?[^/]*$", 1), F.lit("")),
    })


def train(findings: DataFrame, trees: int = 40, depth: int = 6, buckets: int = 256) -> PipelineModel | None:
    """Fits the forest to labelled candidates: the columns of ``candidates`` and ``label`` (1: a secret).

    Rows without label are left out.  Both labels weigh the same.  Without findings of
    both kinds nothing can be learned, and there is no forest.
    """
    known = _measured(findings.where(F.col("label").isin(0, 1))).withColumn("label", F.col("label").cast("double"))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    known = known.withColumn("weight", F.when(F.col("label") == 1, 0.5 / counts[1.0]).otherwise(0.5 / counts[0.0]) * sum(counts.values()))
    forest = Pipeline(stages=[
        FeatureHasher(inputCols=list(_WORDS), outputCol="words_hashed", numFeatures=buckets),
        VectorAssembler(inputCols=[*_MEASURES, "words_hashed"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, weightCol="weight", featureSubsetStrategy="0.3"),
    ]).fit(known)
    # A fresh model holds its training session, which executors can't be sent once a
    # metric was observed in it.  A stored model doesn't.
    path = scratch_path(findings.sparkSession, "secret-forest")
    forest.write().save(path)
    return PipelineModel.load(path)


def find_secrets(docs: DataFrame, findings: DataFrame, threshold: float = 0.5, **columns) -> DataFrame:
    """Every candidate in ``docs`` with the chance that it is a secret.

    Returns ``doc_id``, ``word``, ``length``, ``sha256`` of the string (the secret
    itself isn't passed on), ``probability`` and ``is_secret``.  ``findings`` are
    labelled candidates; unless they hold secrets and false finds, no candidate is
    taken for a secret and all have probability 0.  Null and empty texts hold none, a missing path or
    neighbour counts as an empty word, repeated rows are each reported, and other
    columns are ignored.
    """
    forest, found = train(findings), candidates(docs, **columns)
    scored = forest.transform(_measured(found)) if forest else found
    chance: Column = vector_to_array("probability")[1] if forest else F.lit(0.0)
    return scored.select(
        "doc_id", "word", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("sha256"), chance.alias("probability"),
    ).withColumn("is_secret", F.col("probability") >= threshold)
