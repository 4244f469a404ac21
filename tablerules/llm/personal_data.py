"""Personal data in documents: fixed patterns, and contexts learned from what they find.

Mail addresses, network addresses, card and phone numbers are found by pattern. They, and
long access keys, are the seeds of a bootstrapping search: the two words before a seed form
a lexical pattern; patterns and the identifier-like words they introduce make a graph, in
which patterns are scored by the words known so far and words by their patterns, in turn.
Patterns that reach a high score mark every identifier after them, of whatever form. Only
words with four digits or more take part in the search, as seeds or as finds: contexts of
mail addresses without them are not learned, nor are names with fewer digits found. Only
DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerules.llm.common import keep

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Each kind: a test that texts without any match mostly fail, and the pattern. Possessive
# quantifiers stand where giving back characters could never help a match.
KINDS = {
    "email": ("@", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"[0-9](?:[\x20-]?[0-9]){11,}+"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# A word with four digits or more is identifier-like.
IDENTIFIER = r"(?<!\S)(?=(?:[^\s0-9]*+[0-9]){4})\S++"
FOUR_DIGITS = r"\A(?:[^0-9]*+[0-9]){4}"  # anywhere in a text: those without have no identifier
SEED = r"[0-9a-f]{40}"
ROUNDS, MIN_SCORE, MIN_WORDS = 3, 0.8, 3
CHUNK = 300
SPANS = "array<struct<start:int,kind:int,stop:int>>"


def located(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches: what stands before each (since the last
    match), the match, and where it starts.

    Places are added up within chunks of ``CHUNK`` matches and each chunk is then shifted as a
    whole, so that the work on a text with very many matches grows with their number.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match"))
    first = F.struct(F.lit(0).alias("at"), F.expr(
        "cast(array() as array<struct<gap:string,match:string,start:int>>)").alias("out"))

    def placed(chunk: Column) -> Column:
        return F.aggregate(chunk, first, lambda s, p: F.struct(
            (s["at"] + F.length(p["gap"]) + F.length(p["match"])).alias("at"),
            F.concat(s["out"], F.array(F.struct(
                p["gap"].alias("gap"), p["match"].alias("match"),
                (s["at"] + F.length(p["gap"])).alias("start")))).alias("out")))

    # The outer array has one item, so that the matches are found once and not for each chunk.
    chunks = F.flatten(F.transform(F.array(pairs), lambda all_pairs: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_pairs) - 1) / CHUNK).cast("int")),
        lambda i: placed(F.slice(all_pairs, i * CHUNK + 1, CHUNK)))))
    whole = F.struct(F.lit(0).alias("at"), F.expr(
        "cast(array() as array<array<struct<gap:string,match:string,start:int>>>)").alias("out"))
    shifted = F.aggregate(chunks, whole, lambda s, c: F.struct(
        (s["at"] + c["at"]).alias("at"),
        F.concat(s["out"], F.array(F.transform(c["out"], lambda m: F.struct(
            m["gap"].alias("gap"), m["match"].alias("match"),
            (m["start"] + s["at"]).alias("start"))))).alias("out")), lambda s: F.flatten(s["out"]))
    return F.when(F.size(found) > 0, shifted).otherwise(first["out"])


def _luhn(digits: Column) -> Column:
    """Whether the check sum of a card number holds."""
    places = F.sequence(F.lit(1), F.length(digits))
    total = F.aggregate(places, F.lit(0), lambda s, i: s + F.when(
        (F.length(digits) - i) % 2 == 0, F.substring(digits, i, F.lit(1)).cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                     F.substring(digits, i, F.lit(1)).cast("int") + 1)))
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(matches: Column, kind: str, number: int) -> Column:
    return F.transform(
        F.filter(matches, lambda m: _valid(kind, m["match"])),
        lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"),
                           (m["start"] + F.length(m["match"])).alias("stop")))


def _count(number: int) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long")


def base_spans(text: Column) -> Column:
    """Spans of the fixed patterns by start and kind, stop exclusive, in code points."""
    some_digits = text.rlike("[0-9]")
    out = []
    for i, (kind, (sign, pattern)) in enumerate(KINDS.items()):
        has = F.contains(text, F.lit(sign)) if kind == "email" else (
            text.rlike(r"[0-9]\.[0-9]") if kind == "ip" else
            text.rlike(r"\+[0-9]") if kind == "phone" else some_digits)
        out.append(F.when(has, _spans(located(text, pattern), kind, i)).otherwise(F.expr(f"cast(array() as {SPANS})")))
    return F.array_sort(F.concat(*out))


def trusted_contexts(words: DataFrame, rounds: int = ROUNDS, min_score: float = MIN_SCORE,
                     min_words: int = MIN_WORDS) -> DataFrame:
    """The contexts that introduce identifiers.

    ``words`` has ``context``, ``word`` and ``seed``. In each round, a context's score is
    the mean score of its distinct words (1 for seeds, at first 0 for others); contexts of
    at least ``min_words`` words and ``min_score`` lend their score to all their words.
    """
    spark = words.sparkSession
    graph = keep(spark, words.where("context <> ''").groupBy("context", "word").agg(
        F.max(F.col("seed").cast("double")).alias("score")), "contexts")
    trusted = None
    for _ in range(rounds):
        trusted = (graph.groupBy("context").agg(F.avg("score").alias("trust"),
                                                F.count("*").alias("n"))
                   .where((F.col("n") >= min_words) & (F.col("trust") >= min_score)))
        trusted = keep(spark, trusted.select("context", "trust"), "trusted")
        lent = graph.join(trusted, "context").groupBy("word").agg(F.max("trust").alias("lent"))
        graph = keep(spark, graph.join(keep(spark, lent, "lent"), "word", "left").select(
            "context", "word", F.greatest("score", F.coalesce("lent", F.lit(0.0))).alias("score")),
            "contexts")
    return trusted.select("context")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every document, one row per row of ``docs``.

    Columns: doc_id; ``key``, a hash of the text; ``base`` and ``spans``, arrays of start,
    kind and stop in code points. ``base`` holds what the fixed patterns find (kinds 0 to
    3, as in ``KINDS``), ``spans`` also what learned contexts introduce (kind 4).

    Null and empty texts have no spans; repeated rows, and documents without an id, are
    treated like any other.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    words = F.when(text.rlike(FOUR_DIGITS), F.transform(
        located(text, IDENTIFIER), lambda m: F.struct(
            m["start"].alias("start"), (m["start"] + F.length(m["match"])).alias("stop"),
            F.lower(F.regexp_extract(F.right(m["gap"], F.lit(80)), r"(\S+\s+\S+)\s+$", 1))
            .alias("context"), m["match"].alias("word"))))
    found = keep(spark, docs.select("doc_id", F.xxhash64(text).alias("key"),
                                    base_spans(text).alias("base"), words.alias("words")),
                 "personal")
    seed = F.exists("base", lambda s: (s["start"] < F.col("w.stop")) & (s["stop"] > F.col("w.start")))
    listed = (found.where(F.size("words") > 0).select("key", "base", F.explode("words").alias("w"))
              .select("key", "w.*", seed.alias("known"),
                      (seed | F.col("w.word").rlike(SEED)).alias("seed")))
    trusted = trusted_contexts(listed)
    more = (listed.where("not known").join(trusted, "context").groupBy("key").agg(
        F.collect_set(F.struct("start", F.lit(4).alias("kind"), "stop")).alias("more")))
    return found.join(keep(spark, more, "private"), "key", "left").select(
        "doc_id", "key", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(
            F.array_sort(F.concat("base", "more"))).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets.
    Other columns, and texts without such spans, stay as they are."""
    spark = docs.sparkSession
    spans = keep(spark, find_personal_data(docs).where(F.size("spans") > 0).groupBy("key").agg(
        F.first("spans").alias("spans")), "redactions").select(
        F.col("key").alias("_text_key"), F.col("spans").alias("_text_spans"))
    names = F.array(*[F.lit(f"<{k}>") for k in (*KINDS, "private")])
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    text = F.aggregate("_text_spans", start, lambda s, x: F.when(x["start"] < s["at"], F.struct(
        s["out"].alias("out"), F.greatest(s["at"], x["stop"]).alias("at"))).otherwise(F.struct(
            F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, x["start"] - s["at"]),
                     names[x["kind"]]).alias("out"), x["stop"].alias("at"))),
        lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    joined = docs.withColumn("_text_key", F.xxhash64(F.coalesce("text", F.lit("")))).join(
        spans, "_text_key", "left")
    return joined.withColumn("text", F.when(F.col("_text_spans").isNull(), F.col("text"))
                             .otherwise(text)).select(*docs.columns)


def _listed(spans: str) -> Column:
    kinds = F.array(*map(F.lit, (*KINDS, "private")))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", kinds[s["kind"]], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents: counts per kind, a digest of the pattern matches and
    the places of everything found."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [_count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))
