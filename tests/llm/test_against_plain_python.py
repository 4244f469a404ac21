"""Whole results of text jobs, read from files, against plain Python versions.

All texts are made up for the tests.
"""

import collections
import hashlib
import math
import os
import random
import re
import string
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablerules.llm import decontaminate, likelihood, packing
from tablerules.session import run_dir

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ODD = [None, "", " ", "...", "ONE", "one Two", "É é x", " a\x1fb", "tab\tand\x0bmore\r\n"]


def folder(spark, **tables):
    """A data folder with the given tables of rows (id, text)."""
    out = run_dir(spark, "plain-python")
    for name, (id_column, rows) in tables.items():
        spark.createDataFrame(rows, f"{id_column} long, text string").write.parquet(f"{out}/{name}.parquet")
    return out


def sentences(count, vocabulary, most, seed):
    draw = random.Random(seed)
    return [draw.choice(["", "-", " "]).join(f"{draw.choice(vocabulary)} " for _ in range(draw.randrange(most)))
            for _ in range(count)]


def test_benchmark_overlap(spark):
    # Few different words, so that windows occur by chance and overlap each other.
    items = [*ODD, *sentences(12, ["a", "B"], 30, 1), *sentences(12, ["c", "D", "é"], 7, 2), "a " * 14]
    draw, texts = random.Random(3), [*ODD, *sentences(60, ["a", "b"], 60, 4), "a " * 40]
    texts += [f"{draw.choice(texts)} x y z {draw.choice(items)} {'w ' * draw.randrange(900)}" for _ in range(80)]
    data = folder(spark, documents=("doc_id", list(enumerate(texts))), benchmark=("item_id", list(enumerate(items))))

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = collections.defaultdict(set)
    for item, text in enumerate(items):
        w = words(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i:i + n])].add(str(item))
    want = {}
    for doc, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if owners := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= owners
        names = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want[doc] = (len(w), len(hit), len(found), names, len(hit) > 0 and 20 * len(hit) >= len(w))
    got = {r.doc_id: tuple(r)[1:6] for r in decontaminate.benchmark_overlap(spark, data).collect()}
    assert got == want and {v[4] for v in want.values()} == {True, False}


def test_packed_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*ODD, *sentences(80, ["word", "Zürich", "x=1;", "\n\n", "  ", "don't", "1234567", "漢字"], 900, 5)]
    data = folder(spark, documents=("doc_id", list(enumerate(texts))))
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.packed_documents(spark, data).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert len(pieces) == len(texts)
    for doc, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            part = np.array(ids[at:at + r.length], "<u4").tobytes()
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(part), len(ids))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([0, *(r.length for r in sorted(parts, key=lambda r: r.offset))])
        assert sorted(r.offset for r in parts) == ends[:-1].tolist() and ends[-1] <= 2048


def test_word_model(spark):
    texts = [*ODD, *sentences(120, ["The", "the", "cat", "sat", "ÉTÉ", "x y", "\x1c", "rare"], 40, 6)]
    texts += [f"only here {i}" for i in range(30)]
    data = folder(spark, documents=("doc_id", list(enumerate(texts))))
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = collections.Counter(w for words, out in zip(split, held) if not out for w in words)
    total, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in likelihood.document_likelihood(spark, data).collect()}
    assert len(got) == len(texts)
    for doc, words in enumerate(split):
        r = got[doc]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[doc], len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(
            sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), abs=1e-9)
        assert r.score < 0


@pytest.fixture()
def lattice():
    pieces = ["a", "b", "ab", "ba", "aba", "bb", "abab", "é"]
    weights = np.arange(1.0, 9)
    return pieces, likelihood.Lattice(pieces, np.log(weights / 40), math.log(0.01))


@pytest.mark.parametrize("long", [0, 256])
def test_lattice_sums_over_all_segmentations(lattice, monkeypatch, long):
    """Words of more than ``long`` letters run through the lattice alone, in short stretches."""
    monkeypatch.setattr(likelihood, "LONG", long)
    monkeypatch.setattr(likelihood, "STRETCH", 3)
    pieces, model = lattice
    draw = random.Random(7)
    words = ["".join(draw.choices("abéx", k=draw.randrange(1, 11))) for _ in range(40)]

    def cuts(word):
        """(probability, pieces used) of every segmentation; -1 is a letter of no piece."""
        if not word:
            yield 1.0, []
            return
        begin = [(p, i, (i + 1) / 40) for i, p in enumerate(pieces) if word.startswith(p)]
        if word[0] not in pieces:
            begin.append((word[0], -1, 0.01))
        for piece, i, chance in begin:
            for rest, used in cuts(word[len(piece):]):
                yield chance * rest, [i, *used]

    uses = np.zeros(len(pieces) + 1)
    for n, word in enumerate(words, 1):
        ways = list(cuts(word))
        whole = sum(w[0] for w in ways)
        assert model.log_probability([word])[0] == pytest.approx(math.log(whole))
        for chance, used in ways:
            np.add.at(uses, used, n * chance / whole)
    assert model.expected_uses(words, np.arange(1.0, 41)) == pytest.approx(uses)


def test_a_word_of_a_million_letters(spark):
    """As encoded data gives; it is counted, learned from and scored within a minute."""
    word = "".join(random.Random(8).choices(string.ascii_letters + string.digits + "+/", k=1_000_000))
    texts = [(1, word), (2, f"see {word}{word[:10]} there"), (3, "see there")]
    begin = time.monotonic()
    got = {r.doc_id: r for r in likelihood.score_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert time.monotonic() - begin < 60
    assert got[1].n_tokens == 2 and got[2].n_tokens == 4 and got[2].score < got[3].score < 0
