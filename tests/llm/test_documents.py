"""The corpus operators against plain versions, on small made-up rows with odd cases among them."""

import collections
import hashlib
import os
import random
import types

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridledger.llm import (components, hosts, languages, licenses, mixing, near_duplicates, passages, pieces, quality,
                            tables, toxicity, vector_links)

SCHEMA = "doc_id long, text string, source string, lang string, n_words string, found string"


def words(text):
    return (text or "").encode().split()


def made_up(seed=0, n=60, length=80, pool=400):
    """Sentences of made-up words, with copies, a periodic text, nulls and a repeated row."""
    rng = random.Random(seed)
    texts = [" ".join(f"w{rng.randrange(pool)}" for _ in range(rng.randrange(length))) for _ in range(n)]
    texts += [texts[3], "shared " * 90, texts[5] + "\n" + texts[6], None, "", " \n ", "é x\x1cy z", texts[7].upper()]
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 4}", "en", "clash", "clash") for k, t in enumerate(texts)]
    return [*rows, rows[4]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3)


@pytest.mark.parametrize("size", [3, 12])
def test_repeated_passages(spark, docs, size):
    rows = docs.select("doc_id", "text").collect()
    seen = collections.Counter(tuple(w[k:k + size]) for w in (words(r.text) for r in rows) for k in range(len(w) - size + 1))
    expected = set()
    for r in rows:
        w = words(r.text)
        gone = {k + j for k in range(len(w) - size + 1) if seen[tuple(w[k:k + size])] > 1 for j in range(size)}
        expected.add((r.doc_id, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    got = passages.remove_repeated_passages(docs, size=size, layout=False).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(rows)
    kept = passages.without_repeated_passages(docs, size=size)
    assert kept.columns == docs.columns
    assert {(r.doc_id, b" ".join(words(r.text)).decode()) for r in kept.collect()} == {
        (k, text) for k, n, gone, text in expected if not gone or gone < n}


def test_windows_of_a_frequent_anchor_are_spread():
    rng = random.Random(6)
    phrase = " ".join(f"p{k}" for k in range(20))
    texts = [" ".join([*(f"a{rng.randrange(10**6)}" for _ in range(30)), phrase,
                       *(f"b{rng.randrange(10**6)}" for _ in range(30))]) for _ in range(200)]
    texts += texts[:20]
    batches = [pa.RecordBatch.from_pydict({"doc_id": range(k, k + 20), "text": texts[k:k + 20], "text_key": range(k, k + 20)})
               for k in range(0, 220, 20)]
    largest, covered = [], []
    for frequent in (np.zeros(0, np.uint64), np.arange(1 << 16, dtype=np.uint64)):
        sketch = types.SimpleNamespace(value=(np.full((2, 1 << 13), 255, np.uint8), frequent))
        table = pa.Table.from_batches(passages._suspects(35, 16, sketch)(batches)).sort_by("anchor")
        sizes = collections.Counter()
        for anchor, hashes in zip(table["anchor"].to_pylist(), table["hashes"].to_pylist()):
            sizes[anchor] += len(hashes) // 16
        largest.append(max(sizes.values()))
        covered.append({(doc, k) for found in passages._confirm(35)(table.to_batches())
                        for doc, at in zip(found["doc_id"].to_pylist(), found["at"].to_pylist())
                        for a, b in np.frombuffer(at, np.uint32).reshape(-1, 2).tolist() for k in range(a, b)})
    assert largest[1] * 20 < largest[0]
    assert covered[0] == covered[1] == {(d, k) for d in [*range(20), *range(200, 220)] for k in range(80)}


def test_near_duplicates(spark):
    rng = random.Random(1)
    base = [f"a{k}" for k in range(60)]
    texts = [" ".join(f"x{rng.randrange(30)}" if rng.random() < 0.02 else w for w in base) for _ in range(70)]
    rows = [*made_up(2), *((1000 + k, t, None, None, None, None) for k, t in enumerate(texts))]
    docs = spark.createDataFrame(rows, SCHEMA)
    sets = {}
    for k, text, *_ in rows:
        w = [bytes(x).lower() if x.isascii() else x for x in words(text)]
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = near_duplicates.near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(k, len(s), root[k]) for k, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_that_share_only_frequent_passages(spark):
    """Texts made of 16 of 32 passages, each of which stands in some 600 texts. Two are linked if 15 agree."""
    rng = np.random.default_rng(3)
    made = rng.integers(0, 2, (600, 16))
    twins = made.copy()
    twins[np.arange(600), rng.integers(0, 16, 600)] += 1
    made = np.vstack([made, twins % 2])
    texts = [" ".join(f"p{slot}v{kind}w{k}" for slot, kind in enumerate(row) for k in range(10)) for row in made.tolist()]
    near = (made[:, None] == made[None, :]).sum(axis=2) >= 15
    expected, before = np.arange(len(made)), None
    while before is None or (before != expected).any():
        before, expected = expected, np.where(near, expected[None, :], len(made)).min(axis=1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[k] for k in range(len(made))] == expected.tolist()


def test_near_duplicates_among_many_that_share_a_passage(spark):
    rng = random.Random(4)
    passage, texts = [f"p{k}" for k in range(100)], []
    for _ in range(500):
        own = [f"o{rng.randrange(10**6)}" for _ in range(60)]
        near = list(own)
        for at in (10, 30, 50):
            near[at] = f"n{rng.randrange(10**6)}"
        texts += [" ".join(own + passage), " ".join(near + passage)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {k: k - k % 2 for k in range(1000)}


def test_copies_that_are_similar_only_to_their_original(spark):
    rng = random.Random(5)
    original, texts = [f"b{k}" for k in range(300)], []
    for _ in range(1500):
        copy = list(original)
        for at in rng.sample(range(300), 6):
            copy[at] = f"n{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts.insert(700, " ".join(original))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.component_id for r in near_duplicates.near_duplicates(docs).collect()]
    shingles = [{tuple(w[k:k + 5]) for k in range(296)} for w in map(str.split, texts)]
    linked = [k for k, s in enumerate(shingles) if 100 * len(s & shingles[700]) >= 80 * len(s | shingles[700])]
    assert len(linked) > 1400 and collections.Counter(got).most_common(1)[0][1] >= len(linked)


def test_repeated_rows_stay_once_through_two_stages(spark):
    texts = [" ".join(f"{name}{k}" for k in range(50)) for name in "abcd"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (2, texts[2]), (None, texts[2] + " end"),
            (3, texts[3]), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = passages.without_repeated_passages(near_duplicates.first_of_each_group(docs)).collect()
    assert sorted(map(str, kept)) == sorted(map(str, docs.where(
        "text is null or text not like '%end'").distinct().collect()))


def test_components_follow_long_paths(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = components.connect(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in got} == {(k, 0) for k in range(41)} | {(100, 100), (101, 100)}


def test_host_rules(docs):
    for r in docs.join(hosts.apply_rules(docs).drop("n_words"), "doc_id").collect():
        w = [x.decode() for x in words(r.text)]
        runs = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        again = {k + j for k in range(len(w) - 4) if runs[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (r.text or "").split("\n") if words(x)]
        assert (r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w))


def test_bad_host_takes_its_documents_along(spark):
    good = " ".join(f"w{k}" for k in range(30))
    rows = [(k, "too short" if k < 90 else good, "bad") for k in range(100)]
    rows += [(100 + k, good if k % 10 else "short", f"h{k % 5}") for k in range(200)] + [(900, "short", "new")]
    got = {r.doc_id: r for r in hosts.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not got[95].kept and not got[95].base_failed and got[101].kept
    assert got[900].too_short_rate < 1


def test_signs_count_where_a_host_shows_them_regularly(spark):
    plain = " ".join(f"w{k}" for k in range(30))
    table = plain + " | | | | |"
    rows = [(k, table if k == 0 else plain, "careful") for k in range(300)]
    rows += [(1000 + k, table if k % 4 == 0 else plain, "sloppy") for k in range(300)]
    got = {r.doc_id: r for r in hosts.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(r.kept == (k < 1000 or k % 4 != 0) and not r.base_failed for k, r in got.items())


def test_samples_hold_rare_labels_and_one_text_for_each_id(spark):
    rows = [(k % 500, f"text {k}", "common" if k % 500 else "rare") for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = tables.labelled_sample(docs, docs.select("doc_id", "lang"), "doc_id", "lang", 40, reserve=5).collect()
    assert len(got) == len({r.doc_id for r in got}) == 40 and (0, "text 0", "rare") in {tuple(r) for r in got}


def test_search_keeps_a_short_window(monkeypatch):
    vocabulary = pieces.Vocabulary({"ab": (0, -1.0), "a": (1, -2.0), "b": (2, -2.0), "▁": (3, -1.0)}, [b"ab", b"a", b"b", b" "], [4] * 256, 4)
    windows, advance = [], pieces._advance
    monkeypatch.setattr(pieces, "_advance", lambda text, *rest: windows.append(len(text)) or advance(text, *rest))
    ids = np.frombuffer(pieces.encode("ab" * 5000 + " ab", vocabulary), np.int32)
    assert ids.tolist() == [3] + [0] * 5000 + [3, 0] and 0 < max(windows) <= 6 * vocabulary.longest


def test_members_of_a_large_group_meet_the_others_in_few_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 8)
    rows = [(f"m{k}", "m", [k], 1) for k in range(40)] + [(f"o{k}", f"o{k}", [k], 1) for k in range(8)]
    got = near_duplicates._tiles(spark.createDataFrame(rows, "set_key string, root string, lowest array<long>, path long")
                                 .withColumn("n", F.lit(48)))
    blocks = {}
    for r in got.collect():
        blocks.setdefault(r.set_key, set()).add(r.block)
    roots = {key: root for key, root, *_ in rows}
    assert all(blocks[a] & blocks[b] for a in roots for b in roots if roots[a] != roots[b])
    assert all(len(blocks[f"m{k}"]) == 1 for k in range(40))


def test_frequent_words_are_searched_once(monkeypatch):
    vocabulary = pieces.Vocabulary({"a": (0, -2.0), "ab": (1, -1.0), "b": (2, -2.0), "▁": (3, -1.0)}, [b"a", b"ab", b"b", b" "], [4] * 256, 4)
    searched, advance = [], pieces._advance
    monkeypatch.setattr(pieces, "REMEMBERED", 4)
    monkeypatch.setattr(pieces, "_advance", lambda text, *rest: searched.append(text) or advance(text, *rest))
    text = " ".join(f"ab {'b' * k}" for k in range(1, 8))
    ids = np.frombuffer(pieces.encode(text, vocabulary), np.int32)
    assert ids.tolist() == [k for n in range(1, 8) for k in [3, 1, 3] + [2] * n]
    assert searched.count("▁ab") == 1 and len(vocabulary.known) <= 4


def test_mixing_fills_up_to_the_caps(spark):
    rows = [(k, "w " * 50, "a") for k in range(4)] + [(10 + k, "w " * 50, "b") for k in range(60)] + [(99, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    targets = {r.source_size: r.target for r in got}
    assert targets == {200: 600.0, 3000: 2600.0, 0: 0.0}
    assert all(r.taken <= 3 * r.size for r in got)
    assert abs(sum(r.taken for r in got) - 3200) <= 30
    mixed = mixing.mixed_documents(docs).groupBy("doc_id").agg(F.sum(mixing.word_count("text")).alias("n")).collect()
    assert {r.doc_id: r.n for r in mixed} == {r.doc_id: r.taken for r in got if r.taken}


def test_mixing_takes_documents_whole(spark):
    rows = [(k, "w " * (20 + k % 60), "abc"[k % 3]) for k in range(300)]
    got = mixing.mix_sources(spark.createDataFrame([*rows, rows[8]], "doc_id long, text string, source string")).collect()
    source = {k: s for k, _, s in rows}
    for name in "abc":
        own = [r for r in got if source[r.doc_id] == name]
        assert len({r.doc_id for r in own if r.taken % r.size}) <= 1
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2
        assert len({r.taken // r.size for r in own}) <= 2


def test_vector_links(spark):
    rng = np.random.default_rng(3)
    heart = rng.normal(size=(12, 24))
    vectors = np.vstack([h + rng.normal(size=(9, 24)) * 0.11 for h in heart] + [heart[:1]] * 3)
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, vectors[0].tolist(), None),
           (904, [1.0, None], 1)]
    got = {r.vec_id: r for r in vector_links.vector_links(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    near[np.arange(len(unit))[:, None] % 2 != np.arange(len(unit)) % 2] = False
    assert near.any() and [got[k].n_links for k in range(len(unit))] == near.sum(axis=1).tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in range(900, 905))


def test_pieces_match_the_library():
    from sentencepiece import SentencePieceProcessor
    from sentencepiece import sentencepiece_model_pb2 as pb
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, model = pieces.load_vocabulary(path), pb.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = 1  # search by score, as here, and not by merges
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    text = "Streaming search commits what all paths share, weiterhin und toujours. " * 5
    ids = np.frombuffer(pieces.encode(text.strip(), vocabulary), np.int32)
    assert ids.tolist() == library.encode(text.strip())
    spaced = "▁" + text.strip().replace(" ", "▁")
    assert [k for part in pieces.search(iter(spaced), vocabulary) for k in part] == ids.tolist()


def test_pieces_round_trip(spark, docs):
    odd = docs.unionByName(spark.createDataFrame([(500, "a▁b  c\t🎉\r\n" + "x" * 3000, *["s"] * 4)], SCHEMA))
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode_texts(odd, vocabulary)
    texts = sorted((r.doc_id, r.text or "") for r in odd.collect())
    assert sorted((r.doc_id, r.text or "") for r in pieces.decode_ids(encoded, vocabulary).collect()) == texts
    digests = {r.doc_id: r.decoded_sha256 for r in encoded.where("ids is not null").collect()}
    assert all(digests[k] == hashlib.sha256(t.encode()).hexdigest() for k, t in texts if k in digests)


def test_licences_are_inherited_from_the_nearest_folder(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "print(1)"), ("a/b/c/COPYING", "Licensed under CC BY-NC 4.0."),
            ("a/b/c/d/y.py", None), ("a/z.py", "# Licensed under the Apache License, Version 2.0.\nx = 1"), ("top.py", "licensed"), (None, "")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: (r.license, r.origin) for r in got} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.py": ("MIT", "a/LICENSE"), "a/b/c/COPYING": ("CC-BY-NC-4.0", "a/b/c/COPYING"),
        "a/b/c/d/y.py": ("CC-BY-NC-4.0", "a/b/c/COPYING"), "a/z.py": ("Apache-2.0", "a/z.py"), "top.py": (None, None), None: (None, None)}


def test_network_gradients():
    rng = np.random.default_rng(0)
    net = {k: v.astype(float) for k, v in toxicity.new_network(3).items()}
    inputs, lengths, target = rng.normal(size=(6, 5, 3)), np.array([6, 3, 1, 5, 6]), np.array([0, 1, 1, 0, 1.0])
    _, grads = toxicity.gradients(net, inputs, lengths, target)
    for name, weights in net.items():
        at, step = tuple(rng.integers(0, s) for s in weights.shape), 1e-2
        losses = []
        for move in (step, -2 * step):
            weights[at] += move
            losses.append(toxicity.gradients(net, inputs, lengths, target)[0])
        weights[at] += step
        assert abs((losses[0] - losses[1]) / (2 * step) - grads[name][at]) < 1e-4


@pytest.mark.parametrize("job, truth, least", [
    (quality.document_quality, "quality", 0.9), (toxicity.document_toxicity, "toxic", 0.88)])
def test_held_out_labels(spark, sf001, job, truth, least):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", truth)
    rows = job(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r[truth] for r in rows]) >= least


def test_held_out_languages(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = languages.document_languages(spark, sf001).join(truth, "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) >= 0.97


def test_classifiers_take_odd_and_empty_tables(spark, docs):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (2, 1, 1), (None, 1, 1), (63, 0, None)],
                                   "doc_id long, quality int, toxic int")
    for score in (quality.score_quality, toxicity.score_toxicity):
        for known in (labels, labels.limit(0)):
            assert all(0 <= r.score <= 1 for r in score(docs, known).collect())
        assert score(docs.limit(0), labels).isEmpty()
    found = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, docs).collect()}
    assert found[63] == found[64] == "und" and found[1] == "en"


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for job in (passages.remove_repeated_passages, near_duplicates.near_duplicates, hosts.apply_rules, mixing.mix_sources):
        assert job(none).isEmpty()
    assert vector_links.vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).isEmpty()
