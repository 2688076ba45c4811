"""Near duplicates, contamination, mixing, sharding, nearest vectors and archives against brute force."""

import hashlib
import io
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kpiflow.llm import contamination, mixing, sharding, similar, topk, warc
from kpiflow.llm.rows import take_rows, with_row_key


def shingle_set(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def texts(n, seed, length=60):
    rng = np.random.default_rng(seed)
    return [" ".join(f"w{j}" for j in rng.integers(0, 5000, length)) for _ in range(n)]


@pytest.mark.parametrize("deals", [1, 3])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, deals):
    monkeypatch.setattr(similar, "BLOCK", 3)
    monkeypatch.setattr(similar, "DEALS", deals)
    monkeypatch.setattr(similar, "TILE", deals)
    base, rows = texts(12, 5), []
    rng = np.random.default_rng(6)
    for b in base:
        for _ in range(5):
            words = b.split()
            for at in rng.integers(0, 60, rng.integers(0, 3)):
                words[at] = "new"
            rows.append(" ".join(words))
    rows += [base[0]] * 30 + ["Short text", "short, text!", "", None, None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)] + [(None, "only")], "doc_id long, text string")
    got = {r.doc_id: r for r in similar.near_duplicates(with_row_key(docs)).collect()}
    sets = [shingle_set(t) for t in rows]
    near = defaultdict(set)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                near[i].add(j), near[j].add(i)
    for i in range(len(rows)):
        group, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        others = {j for j in near[i] if sets[j] != sets[i]}
        assert got[i].links == len(near[i])
        assert got[i].group_id == min(group) and (got[i].near_id is None) == (not others)
        if others:
            shared, both = sets[i] & sets[got[i].near_id], sets[i] | sets[got[i].near_id]
            assert got[i].near_id in others and got[i].similarity == pytest.approx(len(shared) / len(both))
        same = [j for j in range(len(rows)) if sets[j] == sets[i]]
        assert got[i].class_id == (min(same) if sets[i] else i)
    assert len(got) == len(rows) + 1 and got[None].near_id is None and got[None].links == 0
    assert similar.near_duplicates(with_row_key(docs.limit(0))).count() == 0


def test_shared_shingles_in_steps(monkeypatch):
    monkeypatch.setattr(similar, "TILE_STEP", 3)
    rng = np.random.default_rng(15)
    items = [np.unique(rng.integers(0, 40, n)).astype(np.uint64) for n in rng.integers(1, 30, 20)]
    first, second = np.arange(0, 20, 2), np.arange(1, 20, 2)
    expected = [[len(set(items[i].tolist()) & set(items[j].tolist())) for j in second] for i in first]
    assert similar.shared_shingles(items, first, second).tolist() == expected
    assert similar.shared_shingles([items[0][:0] + 1, items[1][:1]], first[:1], second[:1]).tolist() == [[0]]


def test_rows_grow_with_a_group_and_not_with_its_square(spark, monkeypatch):
    moved = []

    def counted(cells, keys, work, schema, real=similar.map_runs):
        cells = cells.persist()
        found = real(cells, keys, work, schema).persist()
        moved.append(cells.count() + found.count())
        return found

    monkeypatch.setattr(similar, "map_runs", counted)
    base, rng, totals = texts(1, 13)[0].split(), np.random.default_rng(14), []
    for size in (2000, 4000):
        rows = []
        for i in range(size):
            words = list(base)
            words[int(rng.integers(0, 60))] = f"new{i}"
            rows.append((i, " ".join(words)))
        moved.clear()
        found = similar.near_duplicates(with_row_key(spark.createDataFrame(rows, "doc_id long, text string")))
        assert found.where("group_id = 0").count() == size
        totals.append(sum(moved))
    assert totals[1] < 2.3 * totals[0]


def test_near_copies_in_other_scripts_and_with_other_marks_are_found(spark):
    han = "".join(chr(0x4e00 + i) for i in np.random.default_rng(11).integers(0, 3000, 300))
    plain = texts(1, 12)[0].split()[:60]
    marked = " ".join(f"“{w}”" if i % 7 == 0 else w for i, w in enumerate(plain)).replace(" ", "\u00a0", 9)
    rows = [(0, han), (1, han[:150] + "，" + han[151:]), (2, " ".join(plain)), (3, marked), (4, han[::-1])]
    docs = with_row_key(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.group_id for r in similar.near_duplicates(docs).collect()} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4}


def test_contained_items_equal_brute_force(spark):
    items = [(i, " ".join(t.split()[:12 + 5 * i])) for i, t in enumerate(texts(8, 8))] + [(20, "too short"), (21, None), (22, "")]
    long = texts(1, 9, 20_000)[0]
    cut = " ".join(w if i % 40 != 13 else "changed" for i, w in enumerate(items[7][1].split()))
    docs = [(1, long + ". " + items[0][1].upper()), (2, items[3][1].replace(" ", ", ")), (3, long), (4, cut), (5, None), (6, ""),
            (7, " ".join(items[5][1].split()[:10])), (None, items[1][1]), (2, items[3][1].replace(" ", ", "))]
    df = with_row_key(spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string").drop("item_id"))
    found = contamination.contained_items(df, spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id, round(r.containment, 6)) for r in found.join(df, ["_row_a", "_row_b"]).collect()}
    expected = set()
    for d, text in docs:
        for i, item in items:
            part = shingle_set(item)
            if len((item or "").split()) >= 5 and len(part & shingle_set(text)) >= 0.8 * len(part):
                expected.add((d, i, round(len(part & shingle_set(text)) / len(part), 6)))
    assert got == expected and len(got) >= 4


def test_items_with_shared_or_missing_ids_are_found(spark):
    parts = texts(3, 10)
    items = [(i, " ".join(t.split()[:20])) for i, t in zip((0, 0, None), parts)]
    docs = with_row_key(spark.createDataFrame([(i, t) for i, t in enumerate(parts)], "doc_id long, text string"))
    found = contamination.contained_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.containment) for r in found.join(docs, ["_row_a", "_row_b"]).collect()} == {(0, 0, 1.0), (1, 0, 1.0), (2, None, 1.0)}


def test_short_items_and_items_without_blanks_are_found(spark):
    items = [(0, "Who was Ada?"), (1, "水の沸点は何度ですか。"), (2, "首都は"), (3, "Gold"), (4, "क्या हुआ"), (5, "?!")]
    rows = [(0, "He asked: who was Ada, then?"), (1, "問題です。水の沸点は何度ですか。答えは百度。"), (2, "日本の首都は東京"), (3, "Golden. Who is Ada? Was who"),
            (4, "all that is gold"), (5, "तो क्या हुआ था"), (6, None), (7, "")]
    docs = with_row_key(spark.createDataFrame(rows, "doc_id long, text string"))
    found = contamination.contained_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.join(docs, ["_row_a", "_row_b"]).collect()} == {(0, 0), (1, 1), (2, 2), (4, 3), (5, 4)}


@pytest.mark.parametrize("sizes, expected", [([100, 100, 100], [187.5, 75.0, 37.5]), ([10, 1000, 90], [30.0, 800.0, 270.0]), ([0, 5], [0.0, 5.0]), ([], [])])
def test_targets_share_everything_within_the_limit(sizes, expected):
    got = mixing.targets(sizes)
    assert sum(got) == pytest.approx(sum(sizes)) and all(t <= 3 * s + 1e-9 for t, s in zip(got, sizes))
    assert got == pytest.approx(expected)


def plain_mix(placed, sources):
    """Words taken of each document and the slot that first reads it, slot by slot and word by word."""
    words = {s.number: sorted((r.start, i) for i, r in enumerate(placed) if r.number == s.number and r["size"]) for s in sources}
    lines = {n: [i for _, i in docs for _ in range(placed[i]["size"])] for n, docs in words.items()}
    slots, taken, first, rank = [s.slots for s in sources], Counter(), {}, Counter()
    for position in range(round(sum(slots))):
        point = position * 0x9E3779B97F4A7C15 % 2**64 / 2**64 * sum(slots)
        source = next(s for s in sources if point < sum(slots[:s.number + 1]))
        turn, block = divmod(rank[source.number], source.blocks)
        rank[source.number] += 1
        if turn < 3:
            start = block * source.block_words
            end = source.size if block == source.blocks - 1 else start + source.block_words
            line = lines[source.number]
            for at in range(start, end):
                taken[line[at]] += 1
                if turn == 0 and (at == 0 or line[at - 1] != line[at]):
                    first[line[at]] = position
    return taken, first


def test_mix_equals_reading_slot_by_slot(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PIECE_ROWS", 40)
    rng = np.random.default_rng(10)
    rows = [(int(i), ["a", "b", "c", None][min(3, i % 7)], int(rng.integers(0, 900))) for i in range(400)] + [(1, "b", 50), (1, "b", 50), (None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.taken_words(spark, docs).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in got)
    total, target = Counter(), {}
    for r in got:
        total[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(total[s] - target[s]) <= 0.005 * target[s] for s in target)
    sources = mixing.plan_sources(docs)
    placed = mixing.placed(docs, sources).collect()
    taken, first = plain_mix(placed, sources)
    expected = Counter((r.doc_id, r["size"], taken[i], first.get(i)) for i, r in enumerate(placed))
    assert Counter((r.doc_id, r["size"], r.taken, r.first_slot) for r in got) == expected
    assert mixing.taken_words(spark, docs.limit(0)).count() == 0

    slots = mixing.schedule(spark, sources).orderBy("position").collect()
    half = Counter(r.number for r in slots[:len(slots) // 2])
    assert all(abs(half[s.number] - s.slots / 2) <= 5 for s in sources)
    monkeypatch.setattr(mixing, "_GOLDEN", np.uint64(0))
    assert Counter((r.doc_id, r["size"], r.taken, r.first_slot) for r in mixing.taken_words(spark, docs).collect()) != expected


def test_mixed_documents_keep_the_order_of_the_mix(spark, tmp_path):
    docs = spark.createDataFrame([(i, "ab"[i % 3 == 0], f"{i} " * 40) for i in range(300)] + [(7, "a", "7 " * 40)],
                                 "doc_id long, source string, text string")
    counts = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    reads = {r.doc_id: r for r in mixing.taken_words(spark, counts).collect()}
    mixing.mix_documents(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    rows = spark.read.parquet(f"{tmp_path}/mixed").select("*", F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("at"))
    seen = list(dict.fromkeys(r.doc_id for r in sorted(rows.collect(), key=lambda r: (r.file, r.at)) if r.doc_id != 7))
    assert len(seen) > 150 and seen == sorted(seen, key=lambda i: reads[i].first_slot)


def test_shards_are_balanced_and_gapless(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_ROWS", 200)
    base = texts(9000, 11, 12)
    rows = [(i, t) for i, t in enumerate(base)] + [(9000 + i, t) for i, t in enumerate(base)]
    rows += [(20_000 + i, "the same text, of which there are very many copies") for i in range(9000)] + [(None, None), (3, "")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, key int")
    got = sharding.shard_documents(spark, docs, "").collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((i or -1, t or "") for i, t in rows)
    total, slots = Counter(), defaultdict(list)
    for r in got:
        assert r.size == len((r.text or "").encode()) + 1
        total[r.shard] += r.size
        slots[r.shard].append(r.slot)
    share = sum(total.values()) / 16
    assert len(total) == 16 and all(abs(x - share) <= 0.02 * share for x in total.values())
    homes = defaultdict(set)
    for r in got:
        homes[r.text].add(r.shard)
    assert [t for t, found in homes.items() if len(found) > 1] == ["the same text, of which there are very many copies"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(spark, docs.limit(0), "").count() == 0


def test_nearest_equals_sorting(spark):
    rng = np.random.default_rng(12)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)] + [(300 + i, [0.5] * 8) for i in range(60)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, []), (904, [float("inf")] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").select("vec_id", topk.whole_numbers(F.col("embedding")).alias("vector"))
    got = defaultdict(list)
    for r in topk.nearest(df, df.where("vec_id % 50 = 0"), query_block=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    vectors = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows}
    for q in range(0, 360, 50):
        scores = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)[:10]
        assert got.pop(q) == [(i, -s) for s, i in scores]
    assert not got and topk.nearest(df.limit(0), df.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 5000)
    page = "<p>é\r\n\r\n</p>" * 100
    rows = [(1, "http://a b/\n", page), (9, None, page), (4, "u", page), (5, "u", "small"), (6, "u", "small"), (7, "u", None), (None, "u", page), (9, None, page)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = Counter(map(tuple, warc.archive_round_trip(spark, str(tmp_path)).collect()))
    expected = Counter()
    for i, _, html in rows:
        data = (html or "").encode()
        refers = 9 if html == page and i != 9 else None
        expected[i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers] += 1
    assert got == expected


def test_normaliser_keeps_every_record():
    import gzip
    records = [warc.record(i, f"http://x/{i}", b"p" * i * 1000, hashlib.sha1(b"p" * i * 1000).hexdigest(), None, "2024-01-01T00:00:00Z") for i in range(40)]
    target = io.BytesIO()
    index = warc.normalise_archive(io.BytesIO(gzip.compress(b"".join(records))), target)
    data = target.getvalue()
    assert [gzip.decompress(data[a:a + n]) for a, n, *_ in index] == records
    with pytest.raises(ValueError):
        warc.normalise_archive(io.BytesIO(gzip.compress(records[5][:-500])), io.BytesIO())


def test_take_rows_counts_repeated_rows_once(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "copies long, text string")
    keys = with_row_key(df).distinct().select("_row_a", "_row_b", F.when(F.col("text").isNull(), 0).otherwise(2).alias("copies"))
    assert [tuple(r) for r in take_rows(df, keys).collect()] == [(1, "a"), (1, "a")]


def test_pipeline_keeps_the_columns(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    out = corpus_pipeline.run(spark, small)
    assert out.columns == [*docs.columns, "size", "shard", "slot"]
    assert 0 < out.select("doc_id").distinct().count() < docs.count()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=lambda stage: stage.__name__)
def test_stages_take_odd_rows_and_clashing_columns(spark, small, stage):
    extra = ["size", "shard", "slot", "key", "row", "number", "copies", "group", "links", "item_id", "quality", "w", "_piece", "a.b"]
    long = " ".join(texts(1, 13, 30_000))
    rows = [(1, "one two three four five six", "en", "web", 6), (1, "one two three four five six", "en", "web", 6), (2, "", "en", None, 0),
            (3, None, None, "web", None), (None, "seven eight nine ten eleven", None, None, None), (None, None, None, None, None), (4, long, "en", "books", 9)]
    docs = spark.createDataFrame([(*r, *["x"] * len(extra)) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"`{c}` string" for c in extra))
    out = stage(spark, docs, small)
    assert sorted(out.columns) == sorted(docs.columns)
    got = {(r.doc_id, r.text, r.lang, r.source, r.n_chars) for r in out.collect()}
    assert got and got <= set(rows)
    if stage is sharding.shard_documents:
        assert out.count() == len(rows) and out.schema["size"].dataType.typeName() == "long"
    assert stage(spark, docs.limit(0), small).count() == 0
