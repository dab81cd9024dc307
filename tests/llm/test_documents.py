"""Corpus operators against brute-force versions on small invented texts."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tripwise.llm import exact, mixing, near, packing, passages, sharding, suffixes, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size long, row_key string"


def corpus() -> list[tuple]:
    """Made-up texts with copies, near copies, shared passages, loops, nulls, and columns named like internal ones."""
    draw = random.Random(5)
    vocabulary = ["a", "of", "the", "été", "straße", *("w%d" % k for k in range(300))]
    say = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    shared, base = say(60), say(80).split()
    texts = [None, "", "  \n ", "one", "One", "x" * 900, "ab " * 400, shared, f"{say(30)}\n{shared}  {say(20)}", f"{say(5)} {shared}", say(5000)]
    texts += [say(draw.randrange(1, 90)) for _ in range(40)]
    texts += [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 80, 4)] + [" ".join(base), "  ".join(base), " ".join(base).upper()]
    return [(3 * k + 1, text, draw.choice(["s1", "s2", "s3", None]), 7, "other") for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_equal_brute_force(docs, nothing):
    words = {r[0]: WORDS.findall(r[1] or "") for r in corpus()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for p in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][p : p + 13]), i)
    found = {r["doc_id"]: r for r in passages.remove_repeated_passages(docs).collect()}
    assert len(found) == len(words)
    for i, own in words.items():
        cut = {q for p in range(len(own) - 12) if first[tuple(own[p : p + 13])] < i for q in range(p, p + 13)}
        assert (found[i]["text"], found[i]["n_words"], found[i]["n_removed"]) == (" ".join(w for k, w in enumerate(own) if k not in cut), len(own), len(cut))
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_strings_equal_brute_force(docs, nothing):
    texts = {r[0]: (r[1] or "").encode() for r in corpus()}
    size = 100
    starts = Counter(text[p : p + size] for text in texts.values() for p in range(len(text) - size + 1))
    found = {r["doc_id"]: r for r in suffixes.remove_repeated_strings(docs, size).collect()}
    for i, text in texts.items():
        cut = np.zeros(len(text) + 1, dtype=int)
        for p in range(len(text) - size + 1):
            if starts[text[p : p + size]] > 1:
                cut[p : p + size] = 1
        assert bytes(found[i]["kept"]) == bytes(b for b, gone in zip(text, cut) if not gone)
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"]) == (len(text), cut.sum(), (np.diff(cut, prepend=0) == 1).sum())
    assert suffixes.remove_repeated_strings(nothing).count() == 0


def test_equal_suffixes_meet_across_buckets(spark):
    rows = [(1, 1, key, 0) for key in range(500)] + [(2, key, key, 0) for key in range(50)]
    found = suffixes.repeated_suffixes(spark.createDataFrame(rows, "lead long, next long, row_key long, start int"))
    assert sorted(r["row_key"] for r in found.distinct().collect()) == list(range(500))


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies_equal_all_pairs(docs, nothing, size):
    def shingles(text):
        own = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(own[p : p + size]) for p in range(max(1, len(own) - size + 1))} if own else set()

    sets = {r[0]: shingles(r[1]) for r in corpus()}
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if before == group:
            break
    found = {r["doc_id"]: tuple(r)[1:] for r in near.near_duplicates(docs, size).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near.near_duplicates(nothing).count() == 0


def test_crowded_nodes_branch(docs, monkeypatch):
    whole = {tuple(r) for r in near.near_duplicates(docs, 2).collect()}
    monkeypatch.setattr(near, "NODE_SETS", 12)
    assert {tuple(r) for r in near.near_duplicates(docs, 2).collect()} == whole


def test_pairs_among_unlinked_texts_of_one_template(spark, monkeypatch):
    """Made-up texts share 88 of their 100 words, too few for a link; only planted pairs share two more."""
    monkeypatch.setattr(near, "NODE_SETS", 200)
    template = " ".join(f"t{k}" for k in range(88))
    own = lambda i: " ".join(f"p{i // 2}.{k}" if i < 600 and k < 2 else f"w{i}.{k}" for k in range(12))
    texts = spark.createDataFrame([(i, f"{template} {own(i)}") for i in range(5000)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near.near_duplicates(texts.repartition(8), 1).collect()}
    assert found == {i: i - i % 2 if i < 600 else i for i in range(5000)}


def test_exact_copies_over_two_loads(spark, docs, nothing):
    index = exact.new_index(spark)
    digests = {r[0]: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "").encode()).digest() for r in corpus()}
    sizes, first = Counter(digests.values()), {}
    for i in sorted(digests):
        first.setdefault(digests[i], i)
    found = {r["doc_id"]: r for r in index.add(docs).collect()}
    assert {i: (bytes(r["digest"]), r["keep_id"], r["group_size"], r["kept"]) for i, r in found.items()} == {i: (d, first[d], sizes[d], first[d] == i) for i, d in digests.items()}
    again = index.add(docs.union(spark.createDataFrame([(None, "new text", None, None, None)] * 2, SCHEMA)))
    assert [r["doc_id"] for r in again.filter("kept").collect()] == [None]
    assert index.add(nothing).count() == 0
    staying = exact.drop_copies(docs.union(docs), exact.new_index(spark))
    assert staying.columns == docs.columns and sorted(r["doc_id"] for r in staying.collect()) == sorted(first.values())


def test_mix_reaches_targets(spark, docs, nothing):
    rows = mixing.mix_sources(docs).collect()
    sizes = {r[0]: len(WORDS.findall(r[1] or "")) for r in corpus()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    weights = dict(zip(["s1", "s2", "s3", None], [5, 2, 1, 5]))
    own = {s: sum(r["size"] for r in rows if r["source"] == s) for s in weights}
    target, full = {}, set()
    while True:
        left = sum(own.values()) - sum(3 * own[s] for s in full)
        target = {s: 3 * own[s] if s in full else left * weights[s] / sum(w for o, w in weights.items() if o not in full) for s in weights}
        above = {s for s in weights if target[s] > 3 * own[s]}
        if not above:
            break
        full |= above
    for s in weights:
        of_source = [r for r in rows if r["source"] == s]
        assert all(r["target"] == pytest.approx(target[s]) and 0 <= r["copies"] <= 3 for r in of_source)
        assert abs(sum(r["copies"] * r["size"] for r in of_source) - target[s]) <= max(r["size"] for r in of_source) / 2
    drawn = mixing.draw_mix(docs)
    assert drawn.columns == docs.columns and Counter(r["doc_id"] for r in drawn.collect()) == Counter({r["doc_id"]: r["copies"] for r in rows if r["copies"]})
    assert mixing.mix_sources(nothing).count() == mixing.draw_mix(nothing).count() == 0


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack_documents(docs, packing.default_tokenizer(), 64).collect()
    for i, text, *_ in corpus():
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"])
        assert np.frombuffer(b"".join(r["tokens"] for r in own), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
    filled: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert sorted(filled) == list(range(len(filled))) and all(filled[k] == 64 for k in range(len(filled) - 1))
    assert packing.pack_documents(nothing, packing.default_tokenizer()).count() == 0


def test_added_tokens_in_texts_keep_their_ids(spark):
    """The texts are made up for the test."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    mark = next(iter(tokenizer.get_added_tokens_decoder().values())).content
    texts = [f"one{mark}two {mark} three", mark, "plain words"]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), packing.default_tokenizer()).collect()
    found = {r["doc_id"]: np.frombuffer(r["tokens"], "<u4").tolist()[:-1] for r in pieces}
    assert found == {i: tokenizer.encode(text, add_special_tokens=False).ids for i, text in enumerate(texts)}


def test_tenth_added_shard_moves_nothing_else(spark):
    placed = lambda added: sharding.shard_of(sharding.F.col("id"), sharding.even_tree(40, added=added))
    moved = spark.range(20_000).select(placed(9).alias("a"), placed(10).alias("b")).filter("a != b")
    assert {r["b"] for r in moved.distinct().collect()} == {49}


def test_shards_move_only_into_the_new_one(docs, nothing):
    placed = sharding.place_documents(docs.union(docs), sharding.even_tree(40), sharding.even_tree(41)).collect()
    data = {r[0]: (r[1] or "").encode() for r in corpus()}
    assert all((r["size"], r["text_crc32"]) == (len(data[r["doc_id"]]) + 16, zlib.crc32(data[r["doc_id"]])) for r in placed)
    assert all(r["grown_shard"] in (r["shard"], 40) for r in placed)
    for shard in {r["shard"] for r in placed}:
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.place_documents(nothing, sharding.even_tree(40)).count() == 0


def test_shard_weights_share_out_keys(spark):
    tree = {"r0": {"k0": {0: 1.0, 1: 3.0}}, "r1": {"k0": {2: 4.0}}}
    counts = spark.range(40_000).groupBy(sharding.shard_of(sharding.F.col("id"), tree).alias("s")).count().collect()
    assert {r["s"]: round(r["count"] / 5000) for r in counts} == {0: 1, 1: 3, 2: 4}


def test_toxicity_held_out(spark, nothing):
    """Texts and the insult in them are made up for the test."""
    draw = random.Random(3)
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 8 == 0
        text = [f"w{draw.randrange(400)}" for _ in range(40)]
        text[draw.randrange(40)] = draw.choice(["grumblesnout", "Grumblesnouts!"]) if toxic else "calm"
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    rows += [(5000, None), (5001, "")]
    docs, labelled = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    found = toxicity.score_documents(docs, labelled).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    held = [r for r in found if r["held_out"] and r["doc_id"] < 1200]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found)
    assert sum(r["predicted"] == (r["doc_id"] % 8 == 0) for r in held) / len(held) > 0.98
    assert {r["score"] for r in toxicity.score_documents(docs, labelled.filter("toxic = 0")).collect()} == {0.0}
    assert toxicity.score_documents(nothing, labelled).count() == 0


def test_toxic_share_of_unlabelled_texts(spark):
    """Made-up texts, 30 % of them with an invented insult; only every third of those is confirmed, none as clean."""
    draw = random.Random(8)
    rows = [(i, " ".join([f"w{draw.randrange(300)}" for _ in range(30)] + (["grumblesnout"] if i % 10 < 3 else []))) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 if i % 10 == 0 else None) for i in range(0, 3000, 5)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity_score(docs["text"], model)).collect()}
    assert all((score >= toxicity.TOXIC_FROM) == (i % 10 < 3) for i, score in scores.items())
    few = toxicity.fit_toxicity(docs.filter("doc_id < 150"), labels.filter("doc_id < 60"))
    assert docs.filter("doc_id % 10 > 2").filter(toxicity.toxicity_score(docs["text"], few) >= toxicity.TOXIC_FROM).count() == 0
    noise = np.random.default_rng(1)
    toxic, clean = noise.normal(4, 1, 4000), noise.normal(0, 1, 4000)
    assert abs(toxicity.toxic_share(toxic[:2000], np.append(toxic[2000:2600], clean[:1400])) - 0.3) < 0.05


def test_rows_repeated_many_times(spark):
    """One made-up row 3,000 times beside near copies of it and an unrelated text."""
    base = ["w%d" % k for k in range(40)]
    texts = [(1, " ".join(base))] * 3000 + [(2, " ".join(base[:-1] + ["x"])), (3, " ".join(base[1:])), (4, "nothing of the kind here")]
    found = near.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(4), 2)
    assert sorted(map(tuple, found.distinct().collect())) == [(1, 39, 1, True), (2, 39, 1, False), (3, 38, 1, False), (4, 4, 4, True)]
    assert found.count() == 3003
