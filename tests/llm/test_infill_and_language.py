import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from crease.llm import infill, language

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def rearranged(doc_id, text):
    """The rule for one text, on strings."""
    text = text or ""
    units = UNIT.findall(text)
    h = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, whether, which = (int(h[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or whether % 100 >= 50:
        return len(units), "plain", None, None, sha(text), sha(text)
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    spm = which % 100 < 80
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), sha(out), sha(text)


@pytest.mark.parametrize("piece", [1 << 16, 5])
def test_infill_follows_the_rule_and_loses_nothing(spark, documents, monkeypatch, piece):
    monkeypatch.setattr(infill, "PIECE", piece)
    odd = [(200 + k, t) for k, t in enumerate(["a <M> b", "  lead and trail \n", "x" * 70_000, "é ü 漢字\x0b😀", " "] * 8)]
    rows = documents.select("doc_id", "text", "source", "label").unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True)
    if piece == 5:
        rows = rows.where("length(text) < 2000")
    got = infill.infill_report(infill.infill_pieces(rows)).collect()
    assert Counter(tuple(r) for r in got) == Counter((r.doc_id, *rearranged(r.doc_id, r.text)) for r in rows.collect())
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infill.infill_pieces(documents.limit(0)).count() == 0


def test_pieces_are_the_output_text(documents):
    one = documents.where("doc_id = 107").drop("score")
    for seed in range(4):
        pieces = infill.infill_pieces(one, seed=seed, rate=100).where("position > 0").orderBy("position").collect()
        text = b"".join(p.piece for p in pieces).decode()
        parts = dict(zip(*[iter(re.split("(<[PSM]>)", text)[1:])] * 2))
        assert parts["<P>"] + parts["<M>"] + parts["<S>"] == one.first().text


# Made-up words of three invented languages.
SYLLABLES = {"aa": "ka lo mi ta".split(), "bb": "sch ung ein ver".split(), "cc": "été oui eau çon".split()}


def speech(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(n))


def test_languages_of_held_out_documents(spark):
    rng = np.random.default_rng(6)
    rows = [(k, lang, speech(rng, lang, int(rng.integers(3, 60)))) for k in range(300) for lang in ["aa bb cc".split()[k % 3]]]
    rows += [(900, "aa", None), (901, "bb", "12 !? 3"), (902, None, speech(rng, "cc", 20)), (903, None, ""), (904, "bb", speech(rng, "bb", 60_000))]
    odd = {900: "und", 901: "und", 902: "cc", 903: "und", 904: "bb"}
    wrong = [(k, "zz", text) if zlib.crc32(str(k).encode()) % 4 == 2 else (k, lang, text) for k, lang, text in rows]
    texts = spark.createDataFrame([(*r, 0.5) for r in wrong], "doc_id long, lang string, text string, score double").repartition(3)
    got = {r.doc_id: r for r in language.identify_languages(texts).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    held = [got[k].lang_pred == lang for k, lang, _ in rows if got[k].held_out and k < 900]
    assert len(held) > 50 and np.mean(held) > 0.95
    assert {k: got[k].lang_pred for k in odd} == odd
    assert language.identify_languages(texts.limit(0)).count() == 0
    untaught = language.identify_languages(texts.drop("lang").selectExpr("*", "string(null) lang").limit(5)).collect()
    assert {(r.lang_pred, r.score) for r in untaught} == {("und", 0.0)}


def grams_of(text):
    words = ["".join(c.lower()[0] for c in w) for w in re.findall(r"[^\W\d_]+", text)]
    return Counter(f"_{w}_"[k : k + n] for w in words for n in (1, 2, 3) for k in range(len(w) + 3 - n) if f"_{w}_"[k : k + n] != "_")


def test_ngrams_are_counted_within_words(monkeypatch):
    texts = ["One two, onE!", "", "a", "  été-eau 7x", "one"]
    keys, counts = language.gram_counts(texts, np.arange(5))
    for k, text in enumerate(texts):
        own = counts[(keys >> language.GRAM_BITS) == k]
        assert sorted(own.tolist()) == sorted(grams_of(text).values())
    monkeypatch.setattr(language, "SLICE", 7)
    parted = [language.gram_counts(parts, np.array(numbers)) for parts, numbers in language._slices([*texts, None])]
    again = language._merged(*(np.concatenate(x) for x in zip(*parted)))
    assert (again[0] == keys).all() and (again[1] == counts).all()
