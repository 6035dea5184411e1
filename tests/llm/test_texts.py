import hashlib
import os
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm import mixture, overlap_join, packing, quality, substring_dedup, toxicity
from crease.llm.fm_index import FMIndex
from crease.llm.graph import components
from crease.llm.labelled import fitted, training_sample
from crease.llm.words import word_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


def groups_of(pairs, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_words_of_arrow_buffers():
    texts = ["One two", None, "", " \t", "é x\vy", "two", "ONE"]
    whole = [(w.first_row, w) for w in word_slices(pa.array(["skip", *texts])[1:], fold=True)]
    hashes = [h[w.starts[k] : w.starts[k + 1]].tolist() for _, w in whole for h in [w.hashes] for k in range(w.rows)]
    assert [len(h) for h in hashes] == [len(words_of(t)) for t in texts]
    assert hashes[0] == hashes[6] + hashes[5] and len(set(sum(hashes, []))) == 4
    small = [w.hashes.tolist() for w in word_slices(pa.array(texts), fold=True, limit=3)]
    assert sum(small, []) == sum(hashes, [])


def _peak_mb(run):
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_memory_of_a_batch_stays_a_small_multiple_of_a_slice():
    texts = pa.array(["seven letters a word " * 100] * 3000)  # 6.3 MB
    assert _peak_mb(lambda: [w.rows for w in word_slices(texts)]) < 32


def test_memory_of_packing_does_not_grow_with_a_tasks_texts(monkeypatch):
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        pack = packing._pack(SimpleNamespace(value=f.read()), 2)
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array(["some words and an end. " * 350] * 2000)], ["doc_id", "text"])
    sum(x.num_rows for x in pack(iter([batch.slice(0, 1)])))  # loads the tokenizer
    assert _peak_mb(lambda: [x.num_rows for x in pack(iter([batch]))]) < 64


@pytest.mark.parametrize("in_one_task", [0, 1000])
def test_components(spark, in_one_task):
    links = [(k, k + 1) for k in range(0, 30) if k % 7] + [(50, 3), (50, 40), (60, 60), (9, 61)]
    got = {r.node: r.component for r in components(spark.createDataFrame([*links, (None, 4)], "a long, b long"), in_one_task).collect()}
    links.remove((60, 60))
    assert got == groups_of(links, {n for link in links for n in link})


@pytest.mark.parametrize("block", [4, 256])
def test_overlap_groups_match_all_pairs(documents, block):
    rows = [(r.doc_id, r.text) for r in documents.collect() if r.doc_id is not None]
    sets = {}
    for i, text in rows:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert len(linked) > 10
    want = groups_of(linked, sets)
    got = overlap_join.overlap_groups(documents, words=4, percent=85, block=block).where("doc_id is not null").collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter((i, len(sets[i]), want[i]) for i, _ in rows)


def test_repeated_windows_match_a_scan(documents):
    rows = sorted(((r.doc_id, r.text) for r in documents.collect() if r.doc_id is not None), key=lambda r: r[0])
    first = {}
    for i, text in rows:
        w = words_of(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    want = Counter()
    for i, text in rows:
        w = words_of(text)
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept] += 1
    got = substring_dedup.remove_repeated(documents, size=13).where("doc_id is not null")
    assert Counter(map(tuple, got.collect())) == want
    assert sum(n for (_, _, n, *_), _ in want.items()) > 1000
    left = substring_dedup.without_repeated(documents, size=13)
    assert left.columns == documents.columns and left.count() == documents.count()


@pytest.mark.parametrize("length", [5, 40])
def test_fm_index_finds_every_occurrence(length):
    text = np.append(np.tile(np.random.default_rng(1).integers(1, 5, 200), 2), 0)
    index = FMIndex(text, 5, longest=length)
    assert index.seed < length
    for at in range(0, 360, 7):
        low, high = index.search(np.array([at]), length)
        same = [k for k in range(401 - length) if (text[k : k + length] == text[at : at + length]).all()]
        if len(same) > 1:
            assert sorted(index.suffixes[low[0] : high[0]].tolist()) == same
        else:
            assert high[0] - low[0] == 1


def test_mixture_reaches_its_targets(documents):
    got = mixture.mix_sources(documents, block_words=100).collect()
    again = mixture.mix_sources(documents.repartition(5), block_words=100).collect()
    assert Counter((r.doc_id, r.taken) for r in got) == Counter((r.doc_id, r.taken) for r in again)
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sizes[None] == taken[None] == 0
    free = {s: target[s] / (5, 2, 1)[k % 3] for k, s in enumerate(sorted(x for x in sizes if x)) if target[s] < 2 * sizes[s] - 1e-6}
    assert max(free.values()) == pytest.approx(min(free.values()))


def test_mixed_documents_follow_the_schedule(documents):
    plan = mixture.mix_sources(documents, block_words=100).collect()
    rows = mixture.mixed_documents(documents, block_words=100).collect()
    taken, copies, whole = Counter(), Counter(), {(r.doc_id, r.text) for r in documents.collect()}
    for r in plan:
        taken[r.doc_id] += r.taken
        copies[r.doc_id] += r.copies
    words = Counter()
    for r in rows:
        words[r.doc_id] += len(words_of(r.text))
    assert +words == +taken and Counter(r.doc_id for r in rows) == +copies
    assert sum((r.doc_id, r.text) not in whole for r in rows) <= len({r.source for r in plan})
    ids = Counter(r.doc_id for r in plan)
    slot = {r.doc_id: r.first_slot for r in plan if ids[r.doc_id] == 1 and r.size}
    order = [slot[i] for i in dict.fromkeys(r.doc_id for r in rows) if i in slot]
    assert order == sorted(order)


def test_mixture_cuts_a_long_document_and_parts_its_copies(spark):
    long = [(0, "a", " ".join(f"w{k}" for k in range(90_000)))] + [(k, "a", "\tone  two" * 500) for k in range(1, 11)]
    rows = mixture.mixed_documents(spark.createDataFrame(long, "doc_id long, source string, text string"), share=0.5).collect()
    texts = {i: text for i, _, text in long}
    assert sum(len(words_of(r.text)) for r in rows) == 50_000
    assert all(texts[r.doc_id].startswith(r.text) for r in rows)

    short = spark.createDataFrame([(k, "ab"[k % 2], "word " * 50) for k in range(400)], "doc_id long, source string, text string")
    rows = mixture.mixed_documents(short, weights=(1, 1), share=2.0, block_words=100).collect()
    places = {}
    for k, r in enumerate(rows):
        places.setdefault(r.doc_id, []).append(k)
    assert len(rows) == 800 and all(b - a > 300 for a, b in places.values())
    assert all(40 < sum(r.source == "a" for r in rows[k : k + 100]) < 60 for k in range(0, 800, 100))


def test_packing_is_a_round_trip(documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_documents(documents).collect()
    by_document, lengths = {}, Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths[p.sequence_id] and len(p.ids) == 4 * p.length
        lengths[p.sequence_id] += p.length
        copies = by_document.setdefault(p.doc_id, [])  # the pieces of a row follow each other
        if p.start == 0:
            copies.append(b"")
        assert len(copies[-1]) == 4 * p.start
        copies[-1] += p.ids
    assert max(lengths.values()) <= 4096
    want = {}
    for r in documents.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        want.setdefault(r.doc_id, []).append(ids)
    assert {i: [np.frombuffer(x, "<u4").tolist() for x in found] for i, found in by_document.items()} == want


def test_ids_are_the_tokenizers_whatever_came_before():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        words = packing.Words(f.read())
    texts = ["GELDİ ve", "GELDİ. ve", "ΟΔΟΣ ΟΔΟΣ. 漢字!? हिन्दी,", "it's a 'dog's' e\u0301te\u0301 été", "a<|endoftext|>b. c", "one## 2nd, -- x2!"]
    for text in [*texts, *texts[::-1]]:
        assert np.frombuffer(words.ids(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_cuts_cost_as_little_as_the_best_of_all():
    rng = np.random.default_rng(2)
    for _ in range(40):
        at = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 12))])
        penalty = rng.integers(0, 4, 13)
        pad = lambda n, last: min(packing._padding(n, 16), 3 * (n.bit_count() - 1)) if last else 16 - n
        best = [0.0] + [np.inf] * 12
        for j in range(1, 13):
            best[j] = min((best[i] + pad(int(at[j] - at[i]), j == 12) + penalty[j] * (j < 12) for i in range(j) if at[j] - at[i] <= 16), default=np.inf)
        known = dict(zip(at.tolist(), penalty.tolist()))
        ends = [0, *packing.plan_cuts(at, penalty, 16, 3)]
        cost = sum(packing._padding(int(b - a), 16) + known.get(b, 3) for a, b in zip(ends, ends[1:])) - known[ends[-1]]
        assert ends[-1] == at[-1] and all(0 < b - a <= 16 for a, b in zip(ends, ends[1:]))
        assert cost <= best[12] + 1e-9


def test_classifiers_learn_from_small_samples(spark):
    """Made-up texts: rude ones hold a word of one stem; poor ones repeat a word."""
    rng = np.random.default_rng(4)
    plain = lambda: [f"{a}{b}" for a, b in zip(rng.choice(["ba", "ke", "lo", "mi", "nu"], 40), rng.choice(["ra", "se", "ti", "vo"], 40))]
    rows, labels = [], []
    for k in range(400):
        text = plain()
        if k % 4 == 0:
            text[5], text[20] = "grubbish", "grubb" + str(rng.choice(["y", "er", "est"]))
        if k % 5 == 0:
            text = [text[0]] * 40
        rows.append((k, " ".join(text)))
        labels.append((k, int(k % 5 != 0), int(k % 4 == 0 and k % 5 != 0)))
    rows += [(900, None), (901, ""), (902, "ba " * 30000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (None, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int")
    for score, column in ((quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")):
        got = {r.doc_id: r for r in score(texts, labels).collect()}
        assert len(got) == 403 and all(0 <= r.score <= 1 for r in got.values())
        held = [(got[r.doc_id].predicted, r[column]) for r in labels.dropna().collect() if got[r.doc_id].held_out]
        assert np.mean([a == b for a, b in held]) > 0.9
    rude = got[4]
    assert [rows[4][1][s.begin : s.end][:5] for s in rude.spans] == ["grubb", "grubb"]
    empty = labels.limit(0)
    assert toxicity.score_toxicity(texts, empty).count() == quality.score_quality(texts, empty).count() == 403


def test_word_vectors_come_from_all_documents(spark, monkeypatch):
    """Every document holds the word once, so only their sum shows that it is frequent."""
    texts = [f"rare{k} common next{k % 3}" for k in range(quality.OFTEN)] + [None, "", "common"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    known, vectors = quality.word_vectors(rows.select("text"))
    own = {w: int(s.hashes[0]) for w in {w for t in texts for w in words_of(t)} for s in word_slices(pa.array([w]))}
    assert known.tolist() == [own["common"]]
    place = lambda w: 0 if w == "common" else quality.KNOWN + int(quality._form(next(word_slices(pa.array([w]))))[0])
    near = sum(quality._index[place(w) % len(quality._index)] for t in texts for w in words_of(t) if w != "common")
    assert np.allclose(vectors[0], near / np.linalg.norm(near), atol=1e-5)

    used = []
    fitted = quality.fitted
    monkeypatch.setattr(quality, "fitted", lambda *given: used.append(fitted(*given)) or used[-1])
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert quality.score_quality(rows, labels).count() == len(texts)
    assert used[0].known.tolist() == [own["common"]]


def test_a_sample_is_bounded_in_rows_and_bytes(spark):
    texts = spark.createDataFrame([(k, "x" * 90) for k in range(60)] + [(60, "y" * 5000), (61, None), (0, "x" * 90)], "doc_id long, text string")
    labels = texts.select("doc_id", F.lit(1).alias("toxic"))
    sample = lambda **bounds: [r.text for r in training_sample(texts, labels, "toxic", **bounds).collect()]
    assert 40 < len(sample()) < 62 and len(sample(most=7)) == 7
    some = sample(most_bytes=9000)
    assert set(some) - {None} == {"x" * 90} and 40 < len(some) < 62
    assert fitted(training_sample(texts, labels, "toxic"), lambda texts, y: (len(texts), int(y.sum()))) == (len(sample()),) * 2


def test_toxic_documents_go_and_others_stay_as_they_are(spark):
    """Made-up texts: rude ones hold a word of one stem."""
    rng = np.random.default_rng(5)
    plain = lambda: " ".join(f"{a}{b}" for a, b in zip(rng.choice(["ba", "ke", "lo", "mi", "nu"], 40), rng.choice(["ra", "se", "ti", "vo"], 40)))
    rows = [(k, plain() + (" grubbish " if k % 3 == 0 else " ") + plain(), "x") for k in range(300)] + [(900, None, None), (901, "", "y")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(2)
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int")
    left = toxicity.without_toxic(texts, labels)
    assert left.columns == texts.columns
    assert sorted(map(tuple, left.collect())) == sorted(r for r in rows if r[0] >= 900 or r[0] % 3)
    # Labels that teach nothing drop nothing.
    assert toxicity.without_toxic(texts, labels.where("toxic = 1")).count() == len(rows)
    assert toxicity.without_toxic(texts.limit(0), labels).count() == 0


def test_empty_tables(documents):
    none = documents.limit(0)
    assert overlap_join.overlap_groups(none).count() == 0
    assert substring_dedup.remove_repeated(none).count() == 0
    assert mixture.mix_sources(none).count() == 0
    assert mixture.mixed_documents(none).count() == 0
    assert packing.pack_documents(none).count() == 0
