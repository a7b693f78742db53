"""Text operators against brute force on small made-up documents."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm import language_model, license_scan, line_quality, secrets, toxicity
from marketlens.llm.jaccard_join import similar_groups
from marketlens.llm.links import connected_components
from tests.llm.conftest import TEXTS

LOWER = {c: c + 32 for c in range(65, 91)}


def words(text: str | None) -> list[str]:
    return [w for w in re.split("[ \t-\r]+", text or "") if w]


def test_licenses(documents, no_documents):
    found = {r.doc_id: r for r in license_scan.find_licenses(documents).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i].n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
    assert [(x.first, x.label) for x in found[11].found if x.exact] == [(2, "cc-by"), (6, "reserved"), (9, "reserved")]
    assert license_scan.find_licenses(no_documents).count() == 0


def test_changed_license_notice_is_found(spark):
    notice = dict(license_scan.NOTICES[-2:])["mit"].split()
    changed = " ".join(["x", *notice[:9], "surely", *notice[9:]])  # one word more
    docs = spark.createDataFrame([(1, changed), (2, " ".join(notice[:8]))], "doc_id long, text string")
    found = {r.doc_id: r.found for r in license_scan.find_licenses(docs).collect()}
    assert [(x.label, x.first, x.last) for x in found[1]] == [("mit", 1, len(notice) + 1)]
    assert not found[2]


def brute_groups(texts: dict[int, str], n: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        w = words(text.translate(LOWER))
        sets[i] = {tuple(w[k : k + n]) for k in range(max(len(w) - n + 1, 1))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_groups(spark, n, percent):
    rng = np.random.default_rng(7)
    texts = {i: t or "" for i, t in enumerate(TEXTS[:12])}
    for i in range(20, 160):  # made-up near copies of a few texts
        w = [f"w{k * (i % 4 + 1) % 97}" for k in range(60)]
        for k in rng.integers(0, 60, i % 5):
            w[k] = f"new{rng.integers(1000)}"
        texts[i] = " ".join(w)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_groups(docs, n, percent).collect()}
    assert got == brute_groups(texts, n, percent)
    assert similar_groups(docs.limit(0), n, percent).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(100, 101), (101, 100), (7, 7)], "a long, b long"))
    got = {r.doc_id: r.group for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_quality_measures(documents, no_documents):
    judged = {r.doc_id: r for r in line_quality.judge_documents(documents).collect()}
    for i, text in enumerate(TEXTS):
        w, covered = words(text), set()
        counts = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        for k in range(len(w) - 4):
            if counts[tuple(w[k : k + 5])] > 1:
                covered |= set(range(k, k + 5))
        assert (judged[i].n_words, judged[i].word_chars, judged[i].n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
    assert line_quality.judge_documents(no_documents).count() == 0


def test_boilerplate_is_removed_but_copies_are_kept(spark):
    menu = "Menu 7 home products about us contact terms and privacy"
    own = [(i, f"{menu}\n" + " ".join("own" + chr(97 + i // 26) + chr(97 + i % 26) + chr(97 + k) for k in range(20)), "a") for i in range(40)]
    bare = [(100 + i, f"{menu} \n{'xyz'[i]}", "a") for i in range(3)]
    copies = [(200 + i, "the same short text of a dozen words or so, copied again and again", "b") for i in range(60)]
    docs = spark.createDataFrame([*own, *bare, *copies], "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_quality.keep_good_documents(docs).collect()}
    bare_kept = set(kept) - set(range(40)) - set(range(200, 260))
    assert len(kept) - len(bare_kept) == 100 and len(bare_kept) + sum("Menu" in kept[i] for i in range(40)) == 1
    assert kept[200] == copies[0][1]


@pytest.mark.parametrize("length", [40, 100, 150, 300])
def test_pages_of_one_menu_are_rejected_but_one(spark, length):
    """Made-up pages: a menu with a few own words each. One page keeps the menu, so that no text is lost."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    menu = " ".join(f"menu{letters[k % 26]}{letters[k // 26]}" for k in range(length))
    pages = {i: menu + "\n" + " ".join(f"own{letters[i // 10]}{letters[i % 10]}{letters[k]}" for k in range(8)) for i in range(100)}
    docs = spark.createDataFrame([(i, t, "a") for i, t in pages.items()], "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_quality.keep_good_documents(docs).collect()}
    assert len(kept) == 1 and kept.items() <= pages.items()


def test_a_text_published_with_small_changes_stays_whole_once(spark):
    letters = "abcdefghij"
    text = "\n".join(" ".join(f"word{letters[k]}{letters[n]}" for k in range(10)) for n in range(6))
    near = {i: f"{text}\nchanged{i}" for i in range(1500)}
    docs = spark.createDataFrame([(i, t, "b") for i, t in near.items()], "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_quality.keep_good_documents(docs).collect()}
    assert len(kept) == 1 and kept.items() <= near.items()


def test_short_lines_stay(spark):
    """Made-up code files that share brackets and short statements."""
    name = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    own = F.concat_ws(" ", *[F.concat(F.lit(f"call{x}-"), name) for x in "klmnopqrstuv"])
    docs = spark.range(60).select(
        F.col("id").alias("doc_id"), F.concat_ws("\n", F.lit("if x:"), own, F.lit("else:"), F.lit("return None"), F.lit("}")).alias("text"),
        F.lit("code").alias("source"),
    )
    assert line_quality.keep_good_documents(docs).exceptAll(docs).count() == 0 and line_quality.keep_good_documents(docs).count() == 60


def test_boilerplate_is_removed_from_a_host_with_a_third_of_all_rows(spark):
    notice = "this notice stands below a few pages of a very large host"
    name = F.translate(F.col("doc_id").cast("string"), "0123456789", "abcdefghij")
    own = F.concat_ws(" ", *[F.concat(F.lit(f"{'klmnopqrstuv'[k]}-"), name) for k in range(12)])
    docs = spark.range(9000).select(F.col("id").alias("doc_id")).select(
        "doc_id",
        F.when(F.col("doc_id") < 25, F.concat_ws("\n", own, F.lit(notice))).otherwise(own).alias("text"),
        F.when(F.col("doc_id") < 3000, "large").otherwise(F.concat(F.lit("h"), F.col("doc_id") % 50)).alias("source"),
    )
    kept = line_quality.keep_good_documents(docs)
    assert kept.count() == 9000 and kept.where(F.col("text").contains(notice)).count() == 1


def test_secrets(documents, no_documents):
    found = {r.doc_id: [secrets.KINDS[s.kind] for s in r.spans] for r in secrets.find_secrets(documents).collect()}
    assert found[9] == ["assign", "access", "hex"]
    assert found[8] == ["linked"] and found[10] == []  # a weak candidate counts only beside a user name
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(documents).collect()}
    assert clean[8] == "Login user=bob key [linked] done" and clean[0] is None and clean[4] == TEXTS[4]
    assert secrets.find_secrets(no_documents).count() == 0


def test_a_key_in_a_named_parameter_of_an_address_is_found(spark):
    """Made-up key."""
    key = "Ab3dEf6hIj9lMn2pQr5tUv8x"
    docs = spark.createDataFrame([(1, f"see https://api.example.org/run?a=1&sig={key} now"), (2, f"see {key}")], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert found == {1: [(40, 64)], 2: []}


@pytest.mark.parametrize("length", [24, 100, 300, 900])
def test_parts_within_reach_link_a_key_of_any_length(spark, length):
    """Made-up keys with an address or a user name at any distance before or behind them."""
    key = ("Ab3dEf6hIj9l" * 80)[:length]
    rows = []
    for shift in range(0, 200, 13):
        for gap in (1, 5, 190, 200, 201):
            space = " " * gap
            rows.append((len(rows), "." * shift + " " + key + space + "db://host", gap <= 200))
            rows.append((len(rows), "." * shift + " db://host/" + "x" * length + space + key, gap <= 200))
    docs = spark.createDataFrame(rows, "doc_id long, text string, near boolean")
    found = {r.doc_id: [s.kind for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert found == {i: [3] if near else [] for i, _, near in rows}


def test_language_model(documents, no_documents):
    model = language_model.train(documents)
    counts = Counter(w for t in [*TEXTS, TEXTS[4]] for w in [*words((t or "").translate(LOWER)), None])
    total, known = sum(counts.values()), len(counts)
    assert (model.tokens, model.words) == (total, known)
    for r in language_model.score(documents, model).collect():
        own = [*words((TEXTS[r.doc_id] or "").translate(LOWER)), None]
        expected = sum(math.log10((counts[w] + 1) / (total + known + 1)) for w in own)
        assert r.word_score == pytest.approx(expected) and r.n_known == len(own) and -math.inf < r.score < 0
    empty = language_model.train(no_documents)
    assert language_model.score(documents, empty).where("n_known = 0 AND score < 0").count() == len(TEXTS) + 1


def test_weighted_tree_gives_probabilities(spark):
    rng = np.random.default_rng(1)
    known = rng.integers(0, 4, (5000, 5)) @ 256 ** np.arange(1, 6) + rng.integers(0, 256, 5000)
    contexts = np.union1d(known >> 8, rng.integers(0, 256**5, 500))
    windows = (contexts[:, None] << 8 | np.arange(256)).ravel()
    counted = pa.table({"window": windows, "n": np.where(np.isin(windows, known), 3, 0)})
    table = language_model.weighted_tree(spark.createDataFrame(counted)).toArrow().sort_by("window")
    assert np.allclose((10.0 ** table["log"].to_numpy()).reshape(-1, 256).sum(1), 1, atol=1e-4)


def brute_tree_score(training: list[str], text: str, depth: int = 5) -> float:
    """Context-tree weighting one decision at a time, with a dictionary of all contexts."""
    def decisions(text: str):
        data = b"\xff" * depth + text.encode() + b"\xff"
        for i in range(depth, len(data)):
            for bit in range(8):
                yield data[i - depth : i], (bit, data[i] >> (8 - bit)), data[i] >> (7 - bit) & 1

    counts, children = {}, {}
    for context, node, one in (d for t in training for d in decisions(t)):
        for k in range(depth + 1):
            counts.setdefault((context[k:], node), [0, 0])[one] += 1
            if k:
                children.setdefault((context[k:], node), set()).add((context[k - 1 :], node))

    def own(key) -> float:
        a, b = counts[key]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)

    def evidence(key) -> float:
        if len(key[0]) == depth:
            return own(key)
        return float(np.logaddexp(own(key), sum(map(evidence, children[key])))) - math.log(2)

    def chance(context: bytes, node, k: int) -> float:
        key = (context[depth - k :], node)
        a, b = counts.get(key, (0, 0))
        estimate = (b + 0.5) / (a + b + 1)
        if k == depth or (context[depth - k - 1 :], node) not in counts:
            return estimate
        weight = math.exp(own(key) - math.log(2) - evidence(key))
        return weight * estimate + (1 - weight) * chance(context, node, k + 1)

    ones = ((chance(context, node, 0), one) for context, node, one in decisions(text))
    return sum(math.log10(p if one else 1 - p) for p, one in ones)


def test_language_model_weighs_all_contexts(spark, monkeypatch):
    training = ["4 tins, 4 lids", "7 tins, 7 lids", "", "жук и жаба", "4 tins"]
    texts = [*training, "7 tins, 4 lids", "a", "жаба 4", "new"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.train(docs.where(f"doc_id < {len(training)}"))
    expected = [pytest.approx(brute_tree_score(training, t)) for t in texts]
    assert [r.score for r in language_model.score(docs, model).orderBy("doc_id").collect()] == expected
    monkeypatch.setattr(language_model, "FREQUENT_WINDOW", 30)  # most windows are joined
    assert [r.score for r in language_model.score(docs, model).orderBy("doc_id").collect()] == expected


def test_language_model_grows_with_the_corpus(spark):
    """The digit four bytes back decides what follows, and more text brings more contexts."""
    rows = [(i, f"{i % 10}abc{i % 10} {i}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    few, many = (language_model.train(docs.where(f"doc_id < {n}")) for n in (200, 2000))
    assert many.windows.count() > 4 * few.windows.count()
    asked = spark.createDataFrame([(0, "3abc3 1"), (1, "3abc8 1")], "doc_id long, text string")
    right, wrong = (r.score for r in language_model.score(asked, many).orderBy("doc_id").collect())
    assert right > wrong + 1


def test_toxicity_on_held_out_text(spark):
    """Made-up words: every second document is marked toxic by one of three invented insults."""
    rng, rows = np.random.default_rng(3), []
    for i in range(900):
        w = [f"{a}{b}" for a, b in zip(rng.choice(["mo", "la", "ri"], 30), rng.choice(["tan", "vel", "sun", "der"], 30), strict=True)]
        if i % 2:
            w[rng.integers(30)] = rng.choice(["grumblefink", "snortwaddle", "blatherskit"])
        rows.append((i, " ".join(w), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 600").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs.where("doc_id >= 600"), model).collect()
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in scored) >= 0.95 * len(scored)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x")], "doc_id long, text string")
    assert all(0 <= r.toxicity < 0.5 for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.score_toxicity(odd, toxicity.train(docs, docs.limit(0))).where("toxicity < 0.5").count() == 3
