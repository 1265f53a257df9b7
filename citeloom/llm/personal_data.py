"""Personal data in texts: exact patterns, and identifiers learned from context.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  Those finds are seeds: the words around them become lexical
patterns, patterns and the identifiers that fill them form a graph, and Spark
scores both sides of it in turns.  Patterns that hold known identifiers nearly
always reveal identifiers of the same kind whose form is unknown.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.llm.tables import stored, table

KINDS = ("email", "ip", "card", "phone")

# Each pattern starts only where a run of its characters starts, and takes runs
# possessively, so that the time stays proportional to the text.
_MAIL_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERED = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
_WORD = re.compile(r"\S+")
# What can fill a pattern: groups of digits with single blanks between them, or else one word.
_FILLER = re.compile(r"[+(]*[0-9][0-9()./-]*(?: \(?[0-9][0-9()./-]*)+(?![^\s\"'`\]}>,;:!?|=])|\S+")
# Words without digits or inner signs can't be an address or a number; they only speak against a pattern.
_PLAIN_WORD = r"^[\p{L}\p{M}'’-]*$"
_OPENING = "\"'`([{<"
_EDGES = "\"'`()[]{}<>,;:.!?|="

_SCAN_SCHEMA = """n array<bigint>, base_sha256 string, base array<struct<kind:int,start:int,end:int>>,
    context array<struct<kind:int,start:int,end:int,instance:string,patterns:array<string>>>"""


def _emails(text: str) -> list[tuple[int, int]]:
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and _MAIL_LOCAL.match(text, start - 1):
            start -= 1
        domain = _MAIL_DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            found.append((start, last))
        else:
            last = at + 1
        at = text.find("@", last)
    return found


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every identifier found by form, by kind, then start.

    Kinds count from 0 in the order of ``KINDS``; positions are code points,
    the end exclusive.
    """
    spans = [(0, start, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m.groups()]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            spans.append((3, *m.span()))
    return spans


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before a span, and the words on either side of it."""
    before = re.sub("[0-9]", "0", text[max(0, start - 80):start].rstrip(_OPENING).lower()).split()[-2:]
    after = re.sub("[0-9]", "0", text[end:end + 40].lower()).split()[:1]
    found = [" ".join(before) + " _"] if len(before) == 2 else []
    return found + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def _fillers(text: str, slots: set[str], last_words: set[str]) -> list[tuple[int, int]]:
    """(start, end) of whatever fills one of the patterns ``slots``; ``last_words`` are the words before their gaps."""
    words = re.sub("[0-9]", "0", text.lower()).split()
    after = [k + 1 for k, word in enumerate(words[:-1]) if word in last_words]
    starts, found = [m.start() for m in _WORD.finditer(text)] if after else [], []
    for k in after:
        filler = _FILLER.match(text, starts[k])[0]
        token = filler.strip(_EDGES)
        if filler[0] in "(" and ")" in token:  # an area code in brackets
            token = filler.rstrip(_EDGES)
        start = starts[k] + filler.find(token)
        if token and not slots.isdisjoint(_patterns(text, start, start + len(token))):
            found.append((start, start + len(token)))
    return found


def _in_context(text: str, base: list[tuple[int, int, int]], min_length: int, min_digits: int, fillers=()) -> list[dict]:
    """Seeds, ``fillers`` and other identifier-like tokens, each with the patterns it fills."""
    spans, covered, k = [(kind, start, end) for kind, start, end in base], sorted(s[1:] for s in base), 0
    last = 0
    for start, end in fillers:
        while k < len(covered) and covered[k][1] <= start:
            k += 1
        if start >= last and not any(s < end and e > start for s, e in covered[k:k + 4]):
            spans.append((None, start, end))
            last = end
    covered, k = sorted(s[1:] for s in spans), 0
    for m in _NUMBERED.finditer(text):
        token = m[0].strip(_EDGES)
        start = m.start() + m[0].find(token)
        end = start + len(token)
        if len(token) < min_length or sum("0" <= c <= "9" for c in token) < min_digits:
            continue
        while k < len(covered) and covered[k][1] <= start:
            k += 1
        if not any(s < end and e > start for s, e in covered[k:k + 4]):
            spans.append((None, start, end))
    return [
        {"kind": kind, "start": start, "end": end, "instance": text[start:end].lower()[:200],
         "patterns": _patterns(text, start, end)}
        for kind, start, end in spans
    ]


def _written(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def _scanner(min_length: int, min_digits: int, slots=None):
    """Scans texts; ``slots`` may be a broadcast set of patterns, and of the words before their gaps."""
    @F.pandas_udf(_SCAN_SCHEMA)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            base = base_spans(text)
            rows.append((
                [sum(s[0] == k for s in base) for k in range(len(KINDS))],
                hashlib.sha256(_written(base).encode()).hexdigest(),
                [dict(zip(("kind", "start", "end"), span)) for span in base],
                _in_context(text, base, min_length, min_digits, _fillers(text, *slots.value) if slots else ()),
            ))
        return pd.DataFrame(rows, columns=["n", "base_sha256", "base", "context"])

    return scan


def learned_identifiers(
    mentions: DataFrame, rounds: int = 3, min_support: int = 3, min_confidence: float = 0.8, patterns: bool = False,
) -> DataFrame:
    """(instance, kind) of identifiers known only from the patterns they fill.

    ``mentions`` has (instance, kind or null, patterns).  A pattern's confidence
    in a kind is the summed score of that kind over the distinct instances that
    fill it, with one added doubt; an instance's score joins the confidences of
    its trusted patterns as independent evidence.  Seeds keep the score 1.
    With ``patterns``, the trusted patterns themselves are returned.
    """
    edges = mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("size")).where(F.col("size") >= min_support)
    # A pattern with fewer fillers can never gather the support, so it may go at once.
    edges = stored(edges.join(sizes, "pattern"), "pii-graph")
    seeds = stored(
        mentions.where("kind is not null").select("instance", "kind").distinct().withColumn("score", F.lit(1.0)),
        "pii-seeds",
    )
    scores = seeds
    for _ in range(rounds):
        trusted = (
            edges.join(scores, "instance")
            .groupBy("pattern", "kind", "size")
            .agg(F.sum("score").alias("known"))
            .select("pattern", "kind", (F.col("known") / (F.col("size") + 1)).alias("confidence"), "known")
            .where((F.col("known") >= min_support) & (F.col("confidence") >= min_confidence))
        )
        found = (
            edges.join(trusted, "pattern")
            .groupBy("instance", "kind")
            .agg((1 - F.exp(F.sum(F.log1p(-F.col("confidence"))))).alias("score"))
            .join(seeds.select("instance"), "instance", "left_anti")
        )
        scores = stored(seeds.unionByName(found), "pii-scores")
    if patterns:
        return trusted.select("pattern").distinct()
    return (
        scores.where(F.col("score") >= min_confidence)
        .join(seeds.select("instance"), "instance", "left_anti")
        .groupBy("instance")
        .agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"))
    )


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3, min_support: int = 3,
    min_confidence: float = 0.8, min_length: int = 6, min_digits: int = 3,
) -> DataFrame:
    """Every span of personal data in every text.

    Returns one row per input row: the id, ``n_email``, ``n_ip``, ``n_card``,
    ``n_phone`` and ``base_sha256`` for spans found by form, ``spans`` with all
    spans as ``kind:start:end`` (code points, end exclusive; by kind, then
    start), and ``n_learned`` for those found by context.  A null text counts
    as empty, repeated rows each get their row, a null id is kept, and an empty
    table gives an empty result.  Other columns are ignored.

    Texts are read twice.  Tokens of ``min_length`` characters and ``min_digits``
    digits show which patterns can be trusted; then whatever fills those is a
    candidate, and the patterns are judged again by all that fills them.
    """
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def scan(slots=None) -> tuple[DataFrame, DataFrame]:
        found = _scanner(min_length, min_digits, slots)("text").alias("found")
        scanned = stored(read.select(F.monotonically_increasing_id().alias("row"), "doc_id", found).select("row", "doc_id", "found.*"), "pii-scan")
        return scanned, scanned.select("row", F.explode("context").alias("m")).select("row", "m.*")

    scanned, mentions = scan()
    slots = {row["pattern"] for row in learned_identifiers(mentions, rounds, min_support, min_confidence / 2, patterns=True).collect()}
    if slots:
        last_words = {pattern.split(" _")[0].split()[-1] for pattern in slots}
        scanned, mentions = scan(docs.sparkSession.sparkContext.broadcast((slots, last_words)))
    learned = learned_identifiers(mentions, rounds, min_support, min_confidence).where(~F.col("instance").rlike(_PLAIN_WORD))
    extra = (
        mentions.where("kind is null").drop("kind", "patterns").join(learned, "instance")
        .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("extra"))
    )
    names = F.array(*map(F.lit, KINDS))
    spans = F.array_sort(F.concat("base", F.coalesce("extra", F.expr("cast(array() as array<struct<kind:int,start:int,end:int>>)"))))
    text = F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string")))
    return scanned.join(extra, "row", "left").select(
        "doc_id", *[F.col("n")[k].alias(f"n_{kind}") for k, kind in enumerate(KINDS)], "base_sha256",
        F.array_join(text, ",").alias("spans"), F.coalesce(F.size("extra"), F.lit(0)).alias("n_learned"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(table(spark, data_dir, "documents"))
