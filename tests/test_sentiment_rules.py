"""The rule-based sentiment scorer against its rules applied text by text."""

import pytest

from kpiflow.operators import sentiment as SE
from kpiflow.plans import messages as M
from kpiflow.sources.tables import read_table


def stripped(piece):
    while piece and not piece[0].isalnum():
        piece = piece[1:]
    while piece and not piece[-1].isalnum():
        piece = piece[:-1]
    return piece.lower()


def exact_shares(text, valences, degrees, negations):
    pieces = (text or "").split()
    plain = [stripped(p) for p in pieces]
    but = plain.index("but") if "but" in plain else None
    mixed = text != (text or "").upper() and text != (text or "").lower()
    weights = {1: 0.0, -1: 0.0, 0: 0.0}
    for i, piece in enumerate(pieces):
        value = valences.get(piece.lower(), valences.get(plain[i], 0.0))
        if not value:
            weights[0] += 1
            continue
        before = plain[max(0, i - 3):i][::-1]
        boost = sum(degrees.get(w, 0.0) * fading for w, fading in zip(before, (1.0, 0.95, 0.9)))
        boost += 0.733 * (mixed and piece.upper() == piece != piece.lower())
        value += boost if value > 0 else -boost
        value *= next((negations[w] for w in before if w in negations), 1.0)
        value *= 1.0 if but in (None, i) else 0.5 if i < but else 1.5
        weights[1 if value > 0 else -1] += abs(value) + 1
    if weights[1] or weights[-1]:
        weights[1 if weights[1] >= weights[-1] else -1] += 0.292 * min(4, text.count("!"))
    total = sum(weights.values())
    return [weights[k] / total if total else 0.0 for k in (1, -1, 0)]


def compare(messages, lexicon, modifiers):
    valences = {r.token.lower(): r.valence for r in lexicon.collect()}
    degrees, negations = ({r.token.lower(): r.weight for r in modifiers.collect() if r.kind == kind} for kind in ("degree", "negation"))
    texts = {r.message_ID: r.message_text for r in messages.collect()}
    got = {r.message_ID: (r.pos, r.neg, r.neu) for r in SE.score_texts_with_rules(messages, lexicon, modifiers).collect()}
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        # Scores are rounded to two places.
        assert got[key] == pytest.approx(exact_shares(text, valences, degrees, negations), abs=0.005001), text
    return got


def test_archive_scores_follow_the_rules(spark, small):
    compare(M._messages(spark, small, ["text", "full_text"]).select("message_ID", "message_text"),
            read_table(spark, small, "lexicon"), read_table(spark, small, "modifiers"))


def test_each_rule(spark):
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "token string, valence double")
    modifiers = spark.createDataFrame([("Very", "degree", 0.3), ("slightly", "degree", -0.3), ("not", "negation", -0.74)],
                                      "token string, kind string, weight double")
    rows = ["good but bad", "bad but good", "good day", "good day!!!", "very good day", "slightly good day", "very nice and good",
            "nice nice and good", "not very good day", "this is GOOD day", "", None, "not not bad"]
    texts = spark.createDataFrame(list(enumerate(rows)), "message_ID long, message_text string")
    got = dict(zip(rows, (scores for _, scores in sorted(compare(texts, lexicon, modifiers).items()))))
    assert got["good but bad"][1] > got["good but bad"][0] and got["bad but good"][0] > got["bad but good"][1]
    assert got["slightly good day"][0] < got["very good day"][0]
    assert got["very nice and good"][0] > got["nice nice and good"][0]
    assert got["good day!!!"][0] > got["good day"][0] and got["not very good day"][0] == 0 < got["not very good day"][1]
