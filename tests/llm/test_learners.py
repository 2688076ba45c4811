"""Token counts, toxicity, quality and URL judgement against references and held-out rows."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiflow.llm import quality, tokens, toxicity, urls


def test_token_counts_equal_the_tokenizer(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, models, pre_tokenizers
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    scored = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    reference = Tokenizer(models.Unigram(scored, unk_id=0, byte_fallback=True))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    texts = ["", " ", "  a", "the same the same", "日本語 ☃ x", "é\n\n  b", "\nab c", "a\n", " \nb", "a▁b", "\U0001f600\U0001f600 z", "word " * 3000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, None)], "i long, t string")
    got = {r.i: r.n for r in df.select("i", tokens.token_count(F.col("t"), tokens.read_vocabulary(path)).alias("n")).collect()}
    assert got == {i: len(reference.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)} | {99: 0}


@pytest.mark.parametrize("byte_fallback, expected", [(True, 8), (False, 5)])
def test_ties_go_to_the_longest_last_piece_and_unknowns_fuse(byte_fallback, expected):
    pieces = (("▁", -1.0), ("a", -1.0), ("▁a", -2.0), ("b", -1.0))
    counter = tokens.Counter(tokens.Vocabulary(pieces, byte_fallback, -2.0))
    assert counter.text("a") == 1  # "▁a" and "▁" + "a" score the same
    assert counter.text("aéöb b") == expected  # ▁a, é and ö as four bytes or one unknown, b, ▁, b


def made_up_posts(n):
    """Invented posts for the test: every fourth one holds an insult made up of neutral letters."""
    rng = np.random.default_rng(1)
    words = [f"w{i}x" for i in range(300)]
    return [(i, " ".join(rng.choice(words, 30)) + (" zurgle blorp" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(n)]


def test_toxicity_learns_from_positive_and_unlabelled_texts(spark):
    rows = made_up_posts(400)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows[:300]] + [(None, None, "x"), (5, "", "y")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:150]] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    held = np.array([toxicity.score(t, model) for _, t, _ in rows[300:]])
    truth = np.array([y for *_, y in rows[300:]])
    assert ((held >= 0.3) == truth).mean() > 0.97
    assert 0 <= toxicity.score(None, model) < 0.3
    empty = toxicity.train(docs.limit(0), labels.limit(0))
    assert toxicity.score("anything", empty) < 0.01


def test_toxicity_risk_and_gradient_equal_a_direct_calculation(spark):
    rows = made_up_posts(60)
    docs = spark.createDataFrame([(t, i % 8 == 0) for i, t, _ in rows] + [(None, False), ("", True)], "text string, confirmed boolean")
    known = np.unique(np.concatenate([toxicity.features(t) for _, t, _ in rows[:3]]))
    weights = np.random.default_rng(6).normal(size=len(known) + 1)

    def direct(x):
        missed, harmless = 0.0, 0.0
        for r in docs.collect():
            found = set(toxicity.features(r.text).tolist())
            z = x[-1] + sum(w for f, w in zip(known.tolist(), x) if f in found) * (100 / max(len(found), 1)) ** 0.5
            harmless += np.log1p(np.exp(z)) / 62 - r.confirmed * 0.25 * np.log1p(np.exp(z)) / 9
            missed += r.confirmed * 3 * 0.25 * np.log1p(np.exp(-z)) / 9
        return missed, harmless
    missed, harmless, slope = toxicity.risk(toxicity.narrowed(docs.repartition(3), known), weights, 9, 62, 0.25, 3.0)
    assert (missed, harmless) == pytest.approx(direct(weights), abs=1e-9)
    for i in (0, 17, len(known)):
        nudge = np.eye(len(weights))[i] * 1e-5
        assert slope[i] == pytest.approx((sum(direct(weights + nudge)) - sum(direct(weights - nudge))) / 2e-5, abs=1e-5)


def test_toxicity_features_come_from_all_texts(spark):
    """Made-up texts: a word that marks 8 of 40 toxic examples is found, one that is as common elsewhere is not."""
    made = [(f"common{' raremark' if i < 8 else ''}{' everywhere' if i % 2 else ''}", i < 40) for i in range(2000)]
    found = toxicity.telling_features(spark.createDataFrame(made, "text string, confirmed boolean"), 40, 2000, 4.0)
    assert found.tolist() == toxicity.features("raremark").tolist()


def test_importance_resampling_draws_the_wanted_kind(spark):
    rng = np.random.default_rng(2)
    good = [(i, " ".join(f"w{j}" for j in rng.integers(0, 200, 40)), "n") for i in range(300)]
    poor = [(1000 + i, " ".join(f"w{j}!!" for j in rng.integers(0, 200, 40)), "n") for i in range(60)]
    docs = spark.createDataFrame([*good, *poor, (None, None, "n"), (3, good[3][1], "n")], "doc_id long, text string, log_weight string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, *_ in (good + poor)[::2]], "doc_id long, quality int")
    _, key, least = quality.resampled(docs, labels)
    kept = docs.where(key >= least).collect()
    assert kept[0].asDict().keys() == {"doc_id", "text", "log_weight"}
    assert len([r for r in kept if r.doc_id is not None and r.doc_id < 1000]) == 301
    assert not [r for r in kept if (r.doc_id or 0) >= 1000]
    assert quality.resampled(docs, labels.limit(0))[0].count() == 362


def test_kth_largest_equals_sorting(spark):
    values = [float(x) for x in np.random.default_rng(3).normal(size=500)] + [2.5] * 40
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 20, 200, 540):
        assert quality.kth_largest(df, "v", k, bins=16) == sorted(values)[-k]
    assert quality.kth_largest(df, "v", 541) == float("-inf")


def test_url_parts_rules_and_model(spark):
    rows = [("HTTP://A.Example.ORG/es/1?q", "a.example.org", "/es/1", "example.org/es/"), ("x://b.org#/en", "b.org", "", None),
            ("https://notexample.org/en/12", "notexample.org", "/en/12", "org/"), ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1"),
            ("no scheme.org/", "", "", None), (None, "", "", None), ("", "", "", None), ("a://É.com/fr/", "É.com", "/fr/", "com/fr/")]
    df = spark.createDataFrame([(u,) for u, *_ in rows], "url string")
    host, path = urls.url_parts(F.col("url"))
    got = df.select(host.alias("h"), path.alias("p")).withColumn("r", urls.matching_rule(F.col("h"), F.col("p"))[0]).collect()
    assert [tuple(r) for r in got] == [r[1:] for r in rows]

    rng = np.random.default_rng(4)
    made = [(i, f"http://s{i}.{'com' if i % 3 else 'net'}/{'fr' if i % 2 else 'de'}/{'recipe' if i % 2 else 'casino'}{rng.integers(99)}") for i in range(600)]
    got = urls.judge_urls(spark.createDataFrame(made, "page_id long, url string")).where("rule IS NULL").collect()
    assert len(got) == 200 and np.mean([(r.verdict == "allow") == (r.page_id % 2 == 1) for r in got]) > 0.95
    assert urls.judge_urls(spark.createDataFrame([(1, None), (1, None)], "page_id long, url string")).count() == 2


def test_url_model_counts_every_context(spark):
    """Made-up URLs with very many distinct contexts: the scores equal those of exact counts."""
    rng = np.random.default_rng(5)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz0123456789"))
    made = [(i, f"http://{('a.org', 'a.com/de', 'a.net')[i % 3]}/{''.join(rng.choice(letters, 40))}") for i in range(3000)]
    got = urls.judge_urls(spark.createDataFrame(made, "page_id long, url string"))
    got = got.withColumn("text", F.col("url")).withColumn("held", F.pmod(F.xxhash64("text"), F.lit(5)) == 0).collect()

    def steps(text):
        data = b"\x02" * 5 + text.encode() + b"\x03"
        return [[data[i - k:i + 1] for k in range(6)] for i in range(5, len(data))]
    models = []
    for kind in (0, 1):
        pairs = Counter(g for r in got if r.page_id % 3 == kind and not r.held for step in steps(r.text) for g in step)
        contexts = Counter()
        for gram, n in pairs.items():
            contexts[len(gram), gram[:-1]] += n
        models.append((pairs, contexts))

    def likelihood(text, pairs, contexts):
        logs = []
        for step in steps(text):
            chance = 1 / 256
            for gram in step:
                chance = (pairs[gram] + 2 * chance) / (contexts[len(gram), gram[:-1]] + 2)
            logs.append(np.log(chance))
        return np.mean(logs)
    for r in got[::20]:
        assert r.difference == pytest.approx(likelihood(r.text, *models[0]) - likelihood(r.text, *models[1]), abs=1e-9)


def test_urls_are_judged_by_their_query_and_without_a_scheme(spark):
    """Made-up URLs that differ only after the question mark, some of them without a scheme."""
    starts = ("http://s.org/p", "http://s.com/de/p", "HTTP://S.net/p", "s.net/p")
    made = [(i, f"{starts[i % 4]}?q={'recipe' if i % 4 == 0 or i % 4 > 1 and i % 8 > 3 else 'casino'}{i}") for i in range(800)]
    got = urls.judge_urls(spark.createDataFrame(made, "page_id long, url string")).where("rule IS NULL").collect()
    assert len(got) == 400 and np.mean([(r.verdict == "allow") == ("recipe" in r.url) for r in got]) > 0.95
