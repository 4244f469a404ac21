"""The text jobs on small made-up rows, against plain Python versions of what they compute.

All names, numbers, keys and addresses here are invented for the tests.
"""

import collections
import hashlib
import os
import random
import re
import textwrap

import pytest
from tokenizers import Tokenizer

from tablerules.llm import (archives, decontaminate, licences, likelihood, near_duplicates, packing,
                            personal_data, quality, repeated_text, vector_search)
from tablerules.session import run_dir

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "ze", "ra") for b in ("la", "no", "pi", "sun", "var", "é")]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choices(WORDS, k=n))


def table(spark, rows, schema="doc_id long, text string"):
    """Rows with extra columns whose names the jobs use themselves."""
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr("*", "1 as n", "'x' as key", "2 as score", "3 as spans", "4 as items")


@pytest.fixture(scope="module")
def docs(spark):
    passage, base = prose(1, 60), prose(2, 200).split()
    near = [*base[:100], "changed", *base[101:]]
    texts = [None, "", " \n ", passage, prose(3, 50) + "\n" + passage, passage + " " + passage,
             " ".join(base), " ".join(base), " ".join(near), prose(4, 5000), "one two", "one two",
             "a  b   c \n\n d ", "<|endoftext|> x's 12345"]
    return list(enumerate(texts)) + [(None, "no id"), (9, prose(4, 5000))]


def test_repeated_text(spark, docs):
    places = collections.Counter()
    for _, text in docs:
        words = (text or "").split()
        places.update(tuple(words[i:i + 35]) for i in range(len(words) - 34))
    expected = collections.Counter()
    for doc, text in docs:
        words = (text or "").split()
        hit = {j for i in range(len(words) - 34) if places[tuple(words[i:i + 35])] > 1
               for j in range(i, i + 35)}
        expected[doc, " ".join(w for i, w in enumerate(words) if i not in hit), len(words), len(hit)] += 1
    found = repeated_text.remove_repeated_text(table(spark, docs)).collect()
    assert collections.Counter(map(tuple, found)) == expected


def test_near_duplicates(spark, docs):
    classes = dict(near_duplicates.find_near_duplicates(table(spark, docs)).collect())
    assert len(classes) == 14
    assert classes[6] == classes[7] == classes[8] == 6 and classes[10] == classes[11] == 10
    assert all(classes[i] == i for i in (0, 1, 2, 3, 4, 9))
    kept = near_duplicates.keep_one_each(table(spark, docs))
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [
        0, 1, 2, 3, 4, *([5] if classes[5] == 5 else []), 6, 9, 10, 12, 13]
    assert kept.where("doc_id is null").count() == 1


def test_near_duplicates_in_a_large_family(spark):
    """Forms that are 0.76 alike, in pairs that are 0.87 alike."""
    form = prose(1, 360)
    rows = [(i, f"{form} {prose(1000 + i // 2, 26)} {prose(2000 + i, 24)}") for i in range(400)]
    classes = dict(near_duplicates.find_near_duplicates(table(spark, rows)).collect())
    assert classes == {i: i - i % 2 for i in range(400)}


def test_benchmark_passages(spark, docs):
    passage = prose(1, 60).split()
    items = [(1, " ".join(passage[5:25])), (2, "One, two!"), (3, None), (None, "x"), (4, ""), (5, prose(99, 30))]
    items = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 40):   # in one block, and in several
        rows = decontaminate.find_benchmark(table(spark, docs), items, block_bytes=block).collect()
        by_id = {r.doc_id: r for r in rows}
        assert len(rows) == len(docs)
        assert [tuple(s) for s in by_id[3].spans] == [(5, 25)] and by_id[3]["items"] == ["1"]
        assert [tuple(s) for s in by_id[5].spans] == [(5, 25), (65, 85)]
        assert [tuple(s) for s in by_id[10].spans] == [(0, 2)] and by_id[10]["items"] == ["2"]
        assert by_id[0].n_words == 0 and by_id[0].spans == [] and by_id[6].spans == []
    left = decontaminate.remove_contaminated(table(spark, docs), items)
    assert {r.doc_id for r in left.collect()} == {None, 0, 1, 2, 6, 7, 8, 9, 12, 13}


def test_packing_round_trip(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(table(spark, docs[:14])).collect()
    totals = collections.defaultdict(int)
    for r in rows:
        totals[r.doc_id] += r.length
    assert totals == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1
                      for i, t in docs[:14]}
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= parts[0].window <= 2048
    assert packing.pack(table(spark, [])).count() == 0


def test_archives_round_trip(spark):
    pages = [(i, f"http://site/{i}", f"<p>{prose(i % 7, 80)}</p>") for i in range(40)]
    pages += [(50, None, None), (51, "a\r\nb", ""), (None, "http://none", "alone"), (3, "http://site/3", pages[3][2])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = run_dir(spark, "test-warc")
    rows = archives.read_archives(archives.write_archives(df, folder), folder).collect()
    last = {}
    for page, _, html in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if page is None else page)
    assert sorted((r.page_id or -1, r.payload_bytes, r.payload_digest, r.refers_to or -1) for r in rows) == sorted(
        (p or -1, len((h or "").encode()), archives.digest((h or "").encode()),
         last[h or ""] if p is not None and last[h or ""] != p and last[h or ""] >= 0 else -1)
        for p, _, h in pages)
    assert all(archives.digest(r.payload) == r.payload_digest for r in rows if r.record_type == "response")


def test_archive_dictionary_knows_the_ends_of_long_pages(spark):
    end = prose(5, 1500)
    pages = [(i, f"http://site/{i}", random.Random(i).randbytes(12000).hex() + end) for i in range(80)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    words = archives.build_dictionary(df, "2020-01-01T00:00:00Z")
    assert any(end[i:i + 30].encode() in words for i in range(0, len(end), 10))


def test_personal_data(spark):
    rows = [(1, "Write to ann.b@mail.example.com. or call +49 (30) 123-4567 now"), (2, None), (3, ""),
            (4, "é 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111 or 4111 1111 1111 1112"),
            *[(10 + i, f"the key is {hashlib.sha1(bytes([i])).hexdigest()} here") for i in range(9)],
            (30, "the key is QX-7731-99 here"), (31, "7731 alone"), (32, "the key is QX-77-31-99")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, rows)).collect()}
    spans = lambda doc: [(s.kind, dict(rows)[doc][s.start:s.stop]) for s in found[doc].spans]
    assert spans(1) == [(0, "ann.b@mail.example.com"), (3, "+49 (30) 123-4567")]
    assert spans(4) == [(1, "10.0.0.25"), (2, "4111 1111 1111 1111")]
    assert spans(30) == [(4, "QX-7731-99")] and found[30].base == []
    assert spans(32) == [(4, "QX-77-31-99")]
    assert found[2].spans == [] == found[3].spans == found[31].spans
    clean = {r.doc_id: r.text for r in personal_data.redact(table(spark, rows)).collect()}
    assert clean[1] == "Write to <email>. or call <phone> now" and clean[30] == "the key is <private> here"
    assert clean[2] is None and clean[31] == "7731 alone"


def luhn(digits):
    double = [int(d) * 2 - 9 * (int(d) > 4) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[-1::-2]))) % 10 == 0


def test_personal_data_equals_a_plain_search(spark):
    draw = random.Random(8)
    parts = ["a.b@c-d.org", "x@y", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+44 (0)20 7946 0958", "+1", "é", "12", "-", ".", " ", "5500005555555559", "@", "name", "\n", "+1234567890"]
    rows = [(i, "".join(draw.choices(parts, k=draw.randrange(40)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, " id1234@mail.org, 10.0.0.1;" * 10_000)]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = {r.doc_id: r.base for r in personal_data.find_personal_data(table(spark, rows)).collect()}
    for doc, text in rows:
        want = []
        for kind, (name, pattern) in enumerate(patterns.items()):
            for m in re.finditer(pattern, text or ""):
                digits = re.sub("[^0-9]", "", m[0])
                if (name == "email" or name == "ip" and all(int(p) < 256 for p in m[0].split("."))
                        or name == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                        or name == "phone" and 9 <= len(digits) <= 15):
                    want.append((m.start(), kind, m.end()))
        assert sorted(map(tuple, found[doc])) == sorted(want)


def test_frequent_words_are_bounded(spark):
    counts = spark.createDataFrame([(b"%d" % i, 1 + 5000 // (i + 1)) for i in range(3000)], "word binary, n long")
    head = likelihood.frequent_words(counts, 500)
    assert 300 < len(head) <= 500 and min(head.values()) > 5000 // 501 - 1 and head[b"0"] == 5001
    assert len(likelihood.frequent_words(counts, 3000)) == 3000 and likelihood.frequent_words(counts.limit(0), 5) == {}


def test_licences(spark):
    rows = [(1, "x\nReleased under the MIT License.\ny"), (2, "Some CC-BY text, all rights\nreserved; cc by"),
            (3, None), (4, "under the license released MIT"), (5, "under the license"), (6, "\n\n")]
    found = {r.doc_id: r for r in licences.find_licences(table(spark, rows)).collect()}
    assert (found[1].labels, found[1].score, found[1].n_words) == ("mit", 1.0, 7)
    assert tuple(found[2])[1:7] == (9, 3, 1, 7, "cc-by,reserved", "cc-by,reserved")
    assert found[4].labels == "mit" and found[5].labels == "" and found[3].n_words == 0 == found[6].n_words


def test_licence_words_and_phrases_match_a_plain_search(spark):
    draw, low = random.Random(9), {c: c + 32 for c in range(65, 91)}
    tokens = ["CC", "by", "general", "Public", "license", "all", "rights", "reserved", "é", "x1"]
    rows = [(i, "".join(draw.choice(tokens) + draw.choice([" ", "\n", "\n\n", "-", ". ", " \n ", "\r\n", "\t"])
                        for _ in range(draw.randrange(25)))) for i in range(300)]
    rows += [(300, "one two\n"), (301, "one\n\n"), (302, "\none"), (303, "\n"), (304, None)]
    found = {r.doc_id: tuple(r)[1:6] for r in licences.find_licences(table(spark, rows)).collect()}
    for doc, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(low))
        places = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert found[doc] == (len(words), len(places), min(places)[0] if places else None,
                              max(places)[0] if places else None, ",".join(sorted({p[1] for p in places})))


def test_notices_need_the_name_of_their_licence(spark):
    rows = [(1, "Licensed under the GPL License, Version 2.0"), (2, "This was released under the old license"),
            (3, "Licensed under the Apache License, Version 2.0")]
    found = {r.doc_id: r.labels for r in licences.find_licences(table(spark, rows)).collect()}
    assert found == {1: "", 2: "", 3: "apache-2.0"}


def test_wrapped_licence_notices(spark):
    notices = list(licences.NOTICES.items())
    rows = [(i, "first words\n\n" + textwrap.fill(t, 40, initial_indent=" * ", subsequent_indent=" * ") + "\nint x;")
            for i, (_, t) in enumerate(notices)]
    scattered = "\n".join(w + " filler" * 9 for w in licences.NOTICES["isc"].split())
    found = {r.doc_id: r for r in licences.find_licences(table(spark, [*rows, (99, scattered)])).collect()}
    for i, (label, _) in enumerate(notices):
        assert label in found[i].labels.split(",") and found[i].score == 1.0
    assert found[99].labels == "" and found[99].score == 0


def test_vector_search(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, None), (303, [0.0] * 8), (304, [float("nan")] * 8),
             (305, [1.0]), (None, rows[1][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in vector_search.search(df, df.vec_id % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    good = dict(rows[:302])
    hits = 0
    for q in range(0, 301, 20):
        order = sorted((-sum(a * b for a, b in zip(v, good[q])), i) for i, v in good.items() if i != q)
        hits += len({i for _, i in order[:10]} & set(found[q]))
    assert len(found) == 16 and hits >= 0.9 * 160
    few = df.where("vec_id < 5")
    assert vector_search.search(few, few.vec_id == 0).count() == 4


def test_quality_on_held_out_rows(spark):
    rows = [(i, prose(i, 60) if i % 3 else " | ".join(prose(i, 40).split())) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality int")
    rows += [(700, None), (701, "")]
    scored = quality.score_quality(table(spark, rows), labels)
    judged = scored.select("doc_id", "score", quality.held_out(scored.doc_id).alias("held")).collect()
    assert len(judged) == 602 and all(0 <= r.score <= 1 for r in judged)
    tested = [r for r in judged if r.held and r.doc_id < 600]
    assert sum((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in tested) >= 0.95 * len(tested) > 50
    assert quality.score_quality(table(spark, rows), labels.limit(0)).where("score = 1").count() == 602


def test_quality_votes_keep_the_balance_of_labels(spark):
    rows = table(spark, [(i, prose(i, 30)) for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 6 > 0)) for i in range(600)], "doc_id long, quality int")
    every, few = quality.fit(rows, labels), quality.fit(rows, labels, train_rows=100)
    assert len(few.labels) == 100 and every.prior > 0.8
    assert few.prior == pytest.approx(every.prior)


def test_likelihood(spark):
    rows = [(i, prose(i, 80)) for i in range(60)] + [(90, None), (91, "unheard ☃☃ x" + "y" * 3000)]
    few = likelihood.score_texts(table(spark, rows), head_words=5).orderBy("doc_id").collect()
    all_ = likelihood.score_texts(table(spark, rows)).orderBy("doc_id").collect()
    for a, b in zip(few, all_):
        assert a.n_known == b.n_known and a.base_score == pytest.approx(b.base_score)
        assert a.score == pytest.approx(b.score) and a.score < 0
    by_id = {r.doc_id: r for r in all_}
    assert by_id[90].n_tokens == 1 and by_id[91].n_tokens == 4
    assert by_id[1].score / by_id[1].n_tokens > by_id[91].score / by_id[91].n_tokens
