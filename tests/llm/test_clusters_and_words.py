"""Vector clusters, spelling variants and languages against brute force and held-out texts, on small made-up rows."""

import hashlib
import zlib

import numpy as np
import pytest

from kpiflow.llm import clusters, language, spelling


def plain_clusters(ids, vectors, k, rounds):
    """The same assignment and centroids by measuring every distance anew."""
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:k]
    centroids = [list(vectors[i]) for i in first]
    for turn in range(rounds + 1):
        apart = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for v in vectors]
        own = [d.index(min(d)) for d in apart]
        if turn < rounds:
            for c in range(len(centroids)):
                members = [v for v, o in zip(vectors, own) if o == c]
                if members:
                    centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    return own, [min(d) for d in apart], centroids


@pytest.mark.parametrize("k, scale", [(7, 300), (90, 3), (5, 2**25)])
def test_clusters_equal_plain_distances(spark, k, scale):
    rng = np.random.default_rng(k)
    vectors = rng.integers(-scale, scale, (80, 6)).tolist()
    vectors[10:20] = [vectors[10]] * 10
    frame = spark.createDataFrame([*enumerate(vectors), (100, None), (101, [2**26] * 6)], "vec_id long, vector array<long>")
    got, centroids = clusters.cluster_vectors(frame.repartition(5), k, rounds=4)
    own, distances, expected = plain_clusters(range(80), vectors, k, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == dict(enumerate(zip(own, distances)))
    assert centroids.tolist() == expected


def test_embeddings_without_a_place_are_left_out(spark, tmp_path):
    rows = [(1, [0.5, 0.25]), (1, [0.5, 0.25]), (None, [0.5, -0.001]), (3, [0.5]), (4, None), (5, [float("nan"), 0.0]),
            (6, [None, 0.0]), (7, [1e300, 0.0]), (8, [])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/a/embeddings.parquet")
    got = clusters.cluster_embeddings(spark, f"{tmp_path}/a", length=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance, r.inertia) for r in got) == [(0, 2, 0, 0), (1, 0, 0, 0), (1, 0, 0, 0)]
    assert {r.centroid_sha256 for r in got if r.vec_id} == {hashlib.sha256(b"128,64").hexdigest()}
    spark.createDataFrame(rows[3:5], "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/b/embeddings.parquet")
    assert clusters.cluster_embeddings(spark, f"{tmp_path}/b", length=2).collect() == []


def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long))) and len(long) == len(short) + 1


def test_variants_equal_comparing_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 4)
    monkeypatch.setattr(spelling, "CELLS", 100)
    rng = np.random.default_rng(3)
    counts = {"".join(rng.choice(list("abé"), rng.integers(6, 9))): int(5 ** rng.integers(1, 5)) for _ in range(150)}
    counts |= {"x" * 2000: 5, "x" * 2001: 25, "x" * 2002: 125, "lonely": 7}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}

    def form(word):
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        return best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(form(word)) if form(word) else word

    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {tuple(r) for r in spelling.spelling_variants(words).collect()}
    assert got == {(w, form(w), root(w), n, len(near[w]), counts.get(form(w))) for w, n in counts.items()}
    assert root("x" * 2000) == "x" * 2002
    assert spelling.spelling_variants(words.limit(0)).collect() == []


def test_words_are_counted_over_all_texts(spark):
    rows = [(1, "Straße STRASSE élan-Élan"), (2, None), (None, "Elan'élan 7élan_élan"), (4, ""), (2**60 + 1, "a" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.word: r.n for r in spelling.frequent_words(docs, least_length=4, least_count=1).collect()}
    assert got == {"straße": 1, "strasse": 1, "élan": 4, "Élan": 1, "elan": 1, "a" * 100_000: 1}
    assert spelling.frequent_words(docs.limit(0)).count() == 0


def test_thinned_out_words_lose_one_character(spark):
    docs = spark.createDataFrame([(2**60 + i, "wonderful Wonderful") for i in range(40)], "doc_id long, text string")
    expected = {}
    for i in range(40):
        code = zlib.crc32(f"{2**60 + i}:wonderful".encode())
        at = code % 9 if code % 3 == 0 else 9
        word = "wonderful"[:at] + "wonderful"[at + 1:]
        expected[word] = expected.get(word, 0) + 2
    got = {r.word: r.n for r in spelling.frequent_words(docs, least_count=1, thin_out=3).collect()}
    assert got == expected and len(got) > 2


def test_a_run_loses_one_character_only():
    """What is left of a shortened run may equal another run that is shortened too; both lose one character."""
    runs = ["a" * n for n in range(12, 1, -1)]
    for doc_id in range(50):
        expected = {}
        for run in runs:
            code = zlib.crc32(f"{doc_id}:{run}".encode())
            word = run[1:] if code % 2 == 0 else run
            expected[word] = expected.get(word, 0) + 1
        assert spelling.document_words(doc_id, " ".join(runs), thin_out=2) == expected


def made_up_text(rng, syllables, length):
    return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(length))


TONGUES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ein", "lo", "ung", "re"], "cc": ["ção", "lo", "nh", "ei", "tu"]}


def test_language_of_unseen_texts(spark):
    """Invented languages that share some syllables; a third of the texts is learned from."""
    rng = np.random.default_rng(8)
    rows = [(i, made_up_text(rng, TONGUES[lang], int(rng.integers(4, 80))), lang) for i, lang in enumerate(list(TONGUES) * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 9 < 3"), per_language=20, landmarks=30)
    best, scores = language.predict([text for _, text, _ in rows], model)
    assert np.mean([b == lang for b, (_, _, lang) in zip(best, rows)]) > 0.98
    assert scores.min() >= 0 and scores.max() <= 1
    odd = language.predict([None, "", "12 – 7!", "½²", "\ud800", "lo" * 800_000], model)
    assert odd[0][:5] == ["und"] * 5 and odd[0][5] in TONGUES and not odd[1][:5].any()
    assert language.predict(["ka lo"], language.train(docs.limit(0)))[0] == ["und"]


def test_similarity_is_the_share_of_common_sequences(monkeypatch):
    monkeypatch.setattr(language, "COLUMNS", 7)
    monkeypatch.setattr(language, "PIECE", 5)
    texts = ["The cat, the hat", "that cat!", "Über 3 Öl", "x"]

    def plain(text):
        words = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
        return {words[i:i + n] for n in range(1, 5) for i in range(len(words) - n + 1)}

    sets = [plain(t) for t in texts]
    expected = [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in sets[:3]] for a in sets]
    found = [language.sequences(t) for t in texts]
    assert np.allclose(language.similarities(found, found[:3]), expected)


def test_languages_of_a_table_with_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(9)
    rows = [(i, made_up_text(rng, TONGUES[lang], 30), lang) for i, lang in enumerate(list(TONGUES) * 20)]
    rows += [(None, rows[0][1], None), (5, None, "aa"), (5, "", None), rows[7]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/a/documents.parquet")
    got = language.document_languages(spark, f"{tmp_path}/a").collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
    assert [r.lang_pred for r in got if r.doc_id is None] == ["aa"]
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/b/documents.parquet")
    assert language.document_languages(spark, f"{tmp_path}/b").collect() == []
