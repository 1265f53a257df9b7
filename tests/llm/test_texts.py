"""Operators over single texts, on small rows made up for the tests."""

import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from citeloom.llm import decontamination, language, personal_data, toxicity
from citeloom.llm.tables import sampled_texts

DOCS = "doc_id bigint, text string, found string, n int"  # the last two clash with names used inside


def frame(spark, texts):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in texts], DOCS)


def rows(df, key="doc_id"):
    return sorted(df.collect(), key=lambda r: (r[key] is not None, r[key]))


# Personal data: all addresses and numbers are made up.

def plain_spans(text):
    """The patterns as stated, without regard to speed."""
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 16 <= len(d) <= 19 and (sum(d[::2]) + sum(2 * x - 9 * (x > 4) for x in d[1::2])) % 10 == 0:
            spans.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def test_spans_equal_the_plain_patterns():
    random = np.random.default_rng(1)
    pieces = ["a@b.c", "_d@e.f", "@", ".", "1.2.3.4", "0255.1.1.1", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+1 (555) 010-9999", "+", " ", "-", "é", "12", "x", "%", "(", "\n", "1.2.3.4.5.6.7.8"]
    for _ in range(3000):
        text = "".join(random.choice(pieces, random.integers(0, 9)))
        found = [(personal_data.KINDS[k], a, b) for k, a, b in personal_data.base_spans(text)]
        assert found == plain_spans(text), text


def test_personal_data_odd_rows(spark):
    texts = [(1, "mail é a@b.org"), (1, "mail é a@b.org"), (2, None), (3, ""), (None, "from 10.0.0.1"), (4, "1" * 200_000), (5, "a" * 200_000 + "@")]
    found = rows(personal_data.find_personal_data(frame(spark, texts)))
    assert [(r.doc_id, r.spans) for r in found] == [
        (None, "ip:5:13"), (1, "email:7:14"), (1, "email:7:14"), (2, ""), (3, ""), (4, ""), (5, "")]
    assert found[1].base_sha256 == hashlib.sha256(b"email:7:14").hexdigest()
    assert personal_data.find_personal_data(frame(spark, [])).count() == 0


def test_context_reveals_identifiers_of_another_form(spark):
    known = [(k, f"please write to user{k}@mail.example today") for k in range(12)]
    unseen = [(50, "please write to user77(at)mail today"), (51, "a batch of part12345 came in")]
    found = {r.doc_id: r for r in rows(personal_data.find_personal_data(frame(spark, known + unseen)))}
    assert found[50].spans == "email:16:30" and found[50].n_email == 0 and found[50].n_learned == 1
    assert found[51].spans == ""


def test_context_reveals_names_and_spaced_numbers(spark):
    known = [(k, f"please write to user{k}@mail.example today") for k in range(12)]
    known += [(20 + k, f"or call me on +1 555 010 77{k:02} after noon") for k in range(12)]
    unseen = [(50, "please write to jane(at)mail today"), (51, "or call me on 555 010 7788 after noon"), (52, "or call me on 020 7946 0958, please"),
              (53, "please write to them today"), (54, "call me on (020) 7946 0958.")]
    found = {r.doc_id: r.spans for r in rows(personal_data.find_personal_data(frame(spark, known + unseen)))}
    assert [found[k] for k in range(50, 55)] == ["email:16:28", "phone:14:26", "phone:14:27", "", "phone:11:26"]


# Decontamination

def plain_overlap(text, items, width=10):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item, passage in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), passage or ""))
        size = min(width, len(own))
        windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if size else set()
        for k in range(len(words) - size + 1 if size else 0):
            if tuple(words[k:k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [16_000_000, 60])
def test_overlap_equals_brute_force(spark, block_chars):
    random = np.random.default_rng(2)
    say = lambda n: " ".join(random.choice(["a", "B", "é", "1", "d,"], n))
    items = [(k, say(n)) for k, n in enumerate([0, 1, 3, 4, 5, 6, 7, 12])] + [(9, None), (10, "a a a"), (11, "a a a")]
    docs = [(k, say(k % 40)) for k in range(60)] + [(60, None), (60, None)]
    found = decontamination.find_contamination(
        frame(spark, docs), spark.createDataFrame(items, "item_id bigint, text string"), width=4, block_chars=block_chars)
    got = sorted((r.row.doc_id, r.n_words, sum(h.end - h.start for h in r.hits), r["items"]) for r in found.collect())
    assert got == sorted((i, *plain_overlap(text, items, 4)) for i, text in docs)


def test_removal_of_documents_and_spans(spark):
    items = spark.createDataFrame([(1, "one two three four")], "item_id bigint, text string")
    docs = frame(spark, [(1, "Zero. One two, three four! Five"), (2, "one two three"), (3, None)])
    assert [r.doc_id for r in rows(decontamination.remove_contamination(docs, items, width=4))] == [2, 3]
    cut = decontamination.remove_contamination(docs, items, remove="spans", width=4)
    assert cut.columns == docs.columns
    assert [r.text for r in rows(cut)] == ["Zero. ! Five", "one two three", None]
    with pytest.raises(ValueError):
        decontamination.remove_contamination(docs, items, remove="all")


# Language and toxicity: the sentences are made up.

STEMS = {"en": "the of and ing tion with", "de": "der und ung sch nicht ein", "fr": "le la ment eau qui dans", "es": "el los cion que por ado"}


def sentences(lang, n, seed):
    random = np.random.default_rng(seed)
    parts = STEMS[lang].split()
    return [" ".join("".join(random.choice(parts, random.integers(1, 4))) for _ in range(30)) for _ in range(n)]


def test_language_held_out_accuracy_and_odd_rows(spark):
    learned = [(text, lang) for k, lang in enumerate(STEMS) for text in sentences(lang, 60, k)]
    model = language.train(spark.createDataFrame(learned + [(None, "en"), ("12", "de"), ("x", None)], "text string, lang string"))
    fresh = [(text, lang) for k, lang in enumerate(STEMS) for text in sentences(lang, 40, 100 + k)]
    assert np.mean([model.predict(text)[0] == lang for text, lang in fresh]) > 0.95
    docs = frame(spark, [(1, None), (2, ""), (3, "123 !"), (4, fresh[0][0] * 3000)])
    found = rows(docs.select("doc_id", language.identify(docs, model).alias("p")))
    assert [r.p.lang_pred for r in found] == ["und", "und", "und", "en"] and all(0 <= r.p.score <= 1 for r in found)
    assert language.train(spark.createDataFrame([], "text string, lang string")) is None


def test_rows_without_language_are_dropped(spark):
    docs = spark.createDataFrame([(k, text, "en", 1) for k, text in enumerate(["the thing", "!", None])], "doc_id bigint, text string, lang string, _n int")
    assert [r.doc_id for r in language.drop_undetermined(docs).collect()] == [0]
    assert language.drop_undetermined(docs.withColumn("lang", F.lit(None).cast("string"))).count() == 3


def test_network_gradients_match_differences():
    network = toxicity.Network({"ab": 1, "cd": 2}, np.zeros(2), np.zeros(64), hidden=3, dims=2)
    network.p = {name: value.astype(np.float64) for name, value in network.p.items()}
    words, at, labels = ["ab", "cd", "ef"], np.array([[0, 1, 2, 0], [2, 1, -1, -1]]), np.array([1.0, 0.0])

    def loss():
        logits = network.forward(network.project(network.word_vectors(words)[0].astype(np.float64)), at)[0]
        return np.mean(np.log1p(np.exp(logits)) - labels * logits)

    vectors, source = network.word_vectors(words)
    grads = network.gradients(vectors.astype(np.float64), source, at, labels)
    for name in ("state_f", "state_b", "in_f", "bias_b", "attend", "out", "bias"):
        place = tuple(0 for _ in network.p[name].shape)
        before = network.p[name][place]
        sides = []
        for step in (1e-3, -1e-3):
            network.p[name][place] = before + step
            sides.append(loss())
        network.p[name][place] = before
        assert grads[name][place] == pytest.approx((sides[0] - sides[1]) / 2e-3, abs=2e-4), name


def test_toxicity_finds_one_bad_word_in_long_texts(spark):
    clean = [text for k in range(4) for text in sentences("en", 60, k)]
    insulted = [re.sub(r"^((?:\S+ ){%d})" % (k % 25), rf"\1nastie{'rst'[k % 3]} ", text) for k, text in enumerate(clean)]
    scorer = toxicity.train(clean[:160] + insulted[:160], np.repeat([0, 1], 160), 16, 8)
    good, bad = scorer.score(clean[160:]), scorer.score([" ".join(clean[:20]) + " " + text for text in insulted[160:]])
    assert np.mean(good < 0.7) > 0.95 and np.mean(bad >= 0.7) > 0.95
    docs = frame(spark, [(1, None), (2, ""), (3, "...")])
    assert [r.s for r in docs.select(toxicity.toxicity(docs, scorer).alias("s")).collect()] == [0, 0, 0]


def test_windows_cover_every_word():
    for n in range(1, 60):
        at = toxicity.windows(n, 12, 8)
        assert set(at[at >= 0]) == set(range(n)) and at.shape[1] == 12


# Samples to learn from.

def test_copies_of_one_text_count_once_in_a_sample(spark):
    copies = spark.range(30_000).selectExpr("'the same text' text", "'en' lang")
    others = spark.range(900).selectExpr("concat('text ', id) text", "if(id < 700, 'en', 'de') lang")
    chosen = sampled_texts(copies.union(others), "lang", "text", 500).collect()
    assert len(chosen) == len({r.text for r in chosen}) == 700 and sum(r.lang == "de" for r in chosen) == 200


def test_only_chosen_ids_go_to_the_labelled_texts(spark):
    docs = spark.range(5000).selectExpr("id doc_id", "concat('text ', id) text")
    labels = spark.range(4000).selectExpr("id doc_id", "int(id % 4 = 0) toxic").union(spark.createDataFrame([(9999, 1), (1, None)], "doc_id bigint, toxic int"))
    rows = toxicity.labelled_texts(docs, labels, most=300).collect()
    assert 598 <= len(rows) <= 600 and all(r.toxic == (int(r.text.split()[1]) % 4 == 0) for r in rows)


def test_whole_queries_on_texts(spark, tmp_dir):
    """Held-out rows, digests and thresholds of the registered queries, and empty tables."""
    phrases = {"en": "the cat and the dog walk through this old town", "de": "der Hund und die Katze gehen durch die alte Stadt"}
    texts = [(k, f"{phrases['en' if k % 2 else 'de']} {'vile rotten fool ' * 3 if k % 3 == 0 else 'kind friendly people'} {k}", "en" if k % 2 else "de") for k in range(300)]
    texts += [(1000, None, "en"), (1001, "\u00bd \u00b2 \u2460 12", "de")]
    for name, rows in (("some", texts), ("none", [])):
        folder = f"{tmp_dir}/{name}"
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(k, int(k % 3 == 0)) for k, *_ in rows if k < 1000], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([("b", texts[5][1]), ("a", " ".join(texts[5][1].split()[:8])), ("c", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
        langs = {r.doc_id: r for r in language.document_languages(spark, folder).collect()}
        scores = {r.doc_id: r for r in toxicity.document_toxicity(spark, folder).collect()}
        hits = {r.doc_id: r for r in decontamination.benchmark_overlap(spark, folder).collect()}
        assert len(langs) == len(scores) == len(hits) == len(rows)
    langs = {r.doc_id: r for r in language.document_languages(spark, f"{tmp_dir}/some").collect()}
    scores = {r.doc_id: r for r in toxicity.document_toxicity(spark, f"{tmp_dir}/some").collect()}
    hits = {r.doc_id: r for r in decontamination.benchmark_overlap(spark, f"{tmp_dir}/some").collect()}
    for k, _, lang in texts:
        crc = zlib.crc32(str(k).encode())
        assert langs[k].held_out == (crc % 4 == 2) and scores[k].held_out == (crc % 3 == 1)
        assert langs[k].lang_pred == (lang if k < 1000 else "und")
        assert scores[k].predicted == (scores[k].score >= 0.7) == (k % 3 == 0)
    assert hits[5].items_sha256 == hashlib.sha256(b"a,b").hexdigest() and hits[5].contaminated and not hits[1000].contaminated
