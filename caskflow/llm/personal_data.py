"""Personal data in texts: email and IP addresses, card and phone numbers.

Patterns find the plain cases. They miss others, such as a phone number that is followed by
a card number, as both look like one long number. Narrower patterns propose spans in what
the plain ones left over, and labelers vote on each: its shape, its check digits, lists of
known prefixes and endings, and the words before it. Expectation-maximisation estimates how
reliable each labeler is, without labelled texts, and so how likely each span is personal.
A naive Bayes classifier learns from these estimates, also from what surrounds a span, and
decides which proposed spans are added.

All work on texts and spans is done by Spark's own functions. What is stored between the steps
are positions, votes and hashed surroundings, never the personal data.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.llm.words import text_or_empty
from caskflow.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Runs of like characters are taken whole (possessive), and a match starts at the beginning of
# a run or where the last match ended, so even a very long run is read only once.
LOCAL, HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PLAIN = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@{HOST}++(?:\.{HOST}++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "email": rf"(?<!{LOCAL}){LOCAL}{{1,64}}\x20?[(\[]at[)\]]\x20?{HOST}{{1,63}}(?:(?:\.|\x20?[(\[]dot[)\]]\x20?){HOST}{{1,63}}){{1,8}}",
    "card": r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)[\x20.-]?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
# What a text must contain to be searched at all.
NEEDED = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
NEEDED_PROPOSED = {"email": r"[(\[]at[)\]]", "card": "[0-9]{4}", "phone": r"[0-9]{3}[\x20.-][0-9]{4}"}

# Regular expressions for what speaks for a kind or against it.
KNOWN = {
    "email": r"[.\])\x20](?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|it|nl|ch|at)$",  # frequent endings
    "ip": r"^(?:10|172|192)\.",  # first numbers of common private networks
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35)",  # issuers' prefixes
    "phone": r"^\+?(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])?[\x20.-]?\(?[0-9]{3}",  # country codes
}
CUES = {
    "email": "e-?mail|contact|write|schreib|kontakt|courriel|correo|contacto",
    "ip": r"\bip\b|server|host|address|adresse|dirección",
    "card": "card|visa|amex|credit|karte|carte|tarjeta|iban",
    "phone": "phone|tel|call|mobile|fax|telefon|handy|appel|llam|móvil",
}
COUNTER_CUES = r"version|release|isbn|serial|invoice|order|part|page|seite|página|rechnung|factur|commande|\bno\.|#"
LABELERS = 5
BUCKETS = 1024  # of features of a span
SPAN = "struct<kind:int,plain:boolean,start:int,end:int,pattern:int,features:array<int>>"


def _sums(values: str, start: str) -> str:
    """SQL for ``start`` plus the sums of the first 1, 2, ... numbers of an array."""
    return (
        f"slice(aggregate({values}, array({start}), (sums, v) -> concat(sums, array(element_at(sums, -1) + v))),"
        f" 2, size({values}))"
    )


def with_running_sums(rows: DataFrame, values: str, name: str) -> DataFrame:
    """``rows`` with the running sums of an array column. Runs of 256 numbers are summed on
    their own, so that a long array isn't copied for every number in it."""
    count = f"(size({values}) + 255) div 256"
    runs = f"transform(slice(sequence(0, {count}), 1, int({count})), k -> slice({values}, int(k * 256 + 1), 256))"
    totals = "transform(_runs, run -> aggregate(run, 0, (total, v) -> total + v))"
    return (
        rows.withColumn("_runs", F.expr(runs))
        .withColumn("_totals", F.expr(totals))
        .withColumn("_before", F.expr(f"slice(concat(array(0), {_sums('_totals', '0')}), 1, size(_runs))"))
        .withColumn(name, F.expr(f"flatten(zip_with(_runs, _before, (run, start) -> {_sums('run', 'start')}))"))
        .drop("_runs", "_totals", "_before")
    )


def _search(rows: DataFrame, text: str, pattern: str, needed: str) -> DataFrame:
    """``rows`` with ``found``, the matches of ``pattern`` in a text column, ``gaps``, the text
    around them, and ``places``: the match, its end, what comes before it and after it, by match.

    Arrays are zipped, not looked up by position: Spark may evaluate a column again wherever a
    function over another array refers to it, once for every element."""
    may = F.col(text).rlike(needed)
    none = F.array().cast("array<string>")
    rows = (
        rows.withColumn("found", F.when(may, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none))
        .withColumn("gaps", F.when(F.size("found") > 0, F.split(text, pattern, -1)).otherwise(none))
        .withColumn("lengths", F.zip_with("found", F.slice("gaps", 1, F.size("found")), lambda v, gap: F.char_length(v) + F.char_length(gap)))
    )
    return (
        with_running_sums(rows, "lengths", "end")
        .withColumn("before", F.transform(F.slice("gaps", 1, F.size("found")), lambda gap: F.right(gap, F.lit(40))))
        .withColumn("after", F.transform(F.slice("gaps", 2, F.size("found")), lambda gap: F.left(gap, F.lit(1))))
        .withColumn("places", F.arrays_zip("found", "end", "before", "after"))
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid(kind: str, value: Column) -> Column:
    """Whether a match can be what it looks like, by its length and check digits."""
    size = F.char_length(_digits(value))
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return size.between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return size.between(9, 15)
    return F.lit(True)


def _votes(kind: str, value: Column, before: Column) -> list[Column]:
    """What each labeler says of a span: 1 for personal data, -1 against, 0 for no opinion."""
    shape = {
        "email": value.rlike(r"\.[A-Za-z]{2,24}$"),
        "ip": ~value.rlike(r"(?:^|\.)0[0-9]"),
        "card": F.char_length(_digits(value)).between(15, 16),
        "phone": F.char_length(_digits(value)).between(10, 13),
    }[kind]
    before = F.lower(before)
    yes, no = F.lit(1), F.lit(-1)
    return [
        F.when(shape, yes).otherwise(no),
        F.when(valid(kind, value), yes).otherwise(no),
        F.when(value.rlike(KNOWN[kind]), yes).otherwise(0),
        F.when(before.rlike(CUES[kind]), yes).otherwise(0),
        F.when(before.rlike(COUNTER_CUES), no).otherwise(0),
    ]


def _spans(kind: str, plain: bool) -> Column:
    """One struct (see ``SPAN``) for each usable match."""
    number = KINDS.index(kind)

    def span(place: Column) -> Column:
        value, end, before, after = (place[c] for c in ("found", "end", "before", "after"))
        votes = _votes(kind, value, before)
        pattern = reduce(lambda code, vote: code * 3 + vote + 1, votes, F.lit(number))
        seen = [
            *votes,
            F.lower(F.regexp_extract(before, r"([\p{L}\p{N}]+)[^\p{L}\p{N}]*$", 1)),
            F.translate(F.right(before, F.lit(1)), "0123456789", "0000000000"),
            F.translate(after, "0123456789", "0000000000"),
        ]
        features = F.array(*[F.pmod(F.xxhash64(F.lit(f"{kind} {k}"), v), F.lit(BUCKETS)).cast("int") for k, v in enumerate(seen)])
        fields = [F.lit(number), F.lit(plain), end - F.char_length(value), end, pattern, features]
        usable = valid(kind, value) if plain or kind == "card" else F.lit(True)
        return F.when(usable, F.struct(*fields).cast(SPAN))

    return F.filter(F.transform("places", span), lambda s: s.isNotNull())


def _left_over(kind: str) -> Column:
    """The text with separators of equal length in place of the accepted matches."""

    def piece(gap: Column, value: Column) -> Column:
        blank = F.when(valid(kind, value), F.repeat(F.lit("\n"), F.char_length(value))).otherwise(value)
        return F.concat(gap, F.coalesce(blank, F.lit("")))

    return F.array_join(F.zip_with("gaps", "found", piece), "")


def candidate_spans(docs: DataFrame) -> DataFrame:
    """doc_id and spans of every row of ``docs``: those of the plain patterns, and proposed
    ones in the text that these left over. Positions count code points."""
    rows = docs.select("doc_id", text_or_empty(docs["text"]).alias("text"))
    for kind in KINDS:
        rows = _search(rows, "text", PLAIN[kind], NEEDED[kind]).withColumn(kind, _spans(kind, True))
        if kind in PROPOSED:
            left = F.when(F.size("found") > 0, _left_over(kind)).otherwise(F.col("text"))
            may = F.col("text").rlike(NEEDED_PROPOSED[kind])
            rows = rows.withColumn("left", F.when(may, left).otherwise(""))
            rows = _search(rows, "left", PROPOSED[kind], NEEDED_PROPOSED[kind])
            rows = rows.withColumn(kind, F.concat(kind, _spans(kind, False)))
        rows = rows.select("doc_id", "text", *KINDS[: KINDS.index(kind) + 1])
    return rows.select("doc_id", F.concat(*KINDS).alias("spans"))


def estimate_votes(counts: dict[int, int], rounds: int = 50) -> list[float]:
    """How likely a span with each pattern of votes is personal, by expectation-maximisation.

    Every labeler has a share of votes for, against and neither among personal spans and
    among others; labelers are taken as independent. Ten imagined spans of each sort, on which
    labelers are right four times in five, keep the two sorts apart when votes are few."""
    patterns = len(KINDS) * 3**LABELERS

    def votes(pattern: int) -> list[int]:
        return [pattern // 3**k % 3 for k in reversed(range(LABELERS))]

    imagined = {True: (1.0, 1.0, 8.0), False: (8.0, 1.0, 1.0)}
    shares = {c: [[v / 10 for v in imagined[c]]] * LABELERS for c in (True, False)}
    prior = [0.5] * len(KINDS)

    def likely(pattern: int) -> float:
        kind = pattern // 3**LABELERS
        odds = math.log(prior[kind] / (1 - prior[kind]))
        odds += sum(math.log(shares[True][k][v] / shares[False][k][v]) for k, v in enumerate(votes(pattern)))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))

    for _ in range(rounds):
        weights = {p: (n * likely(p), n * (1 - likely(p))) for p, n in counts.items()}
        for side, c in enumerate((True, False)):
            found = [list(imagined[c]) for _ in range(LABELERS)]
            for p, w in weights.items():
                for k, v in enumerate(votes(p)):
                    found[k][v] += w[side]
            shares[c] = [[v / sum(row) for v in row] for row in found]
        for kind in range(len(KINDS)):
            of_kind = [w for p, w in weights.items() if p // 3**LABELERS == kind]
            prior[kind] = (5 + sum(w[0] for w in of_kind)) / (10 + sum(map(sum, of_kind)))
    return [likely(p) for p in range(patterns)]


def _numbers(values: list[float]) -> Column:
    """A constant array of doubles."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def fit_spans(found: DataFrame) -> tuple[list[float], float]:
    """Weight of each feature bucket and the offset of a naive Bayes classifier of spans,
    trained on the estimates of :func:`estimate_votes`. Collects one row per vote pattern and
    one per bucket."""
    spans = found.select(F.explode("spans").alias("span")).select("span.*")
    counts = {r["pattern"]: r["count"] for r in spans.groupBy("pattern").count().collect()}
    judged = spans.withColumn("likely", F.get(_numbers(estimate_votes(counts)), F.col("pattern")))
    by_bucket = (
        judged.select("likely", F.explode("features").alias("bucket"))
        .groupBy("bucket")
        .agg(F.sum("likely").alias("yes"), F.sum(1 - F.col("likely")).alias("no"))
        .collect()
    )
    features = LABELERS + 3
    yes = 1 + sum(r["yes"] for r in by_bucket) / features
    no = 1 + sum(r["no"] for r in by_bucket) / features
    weights = [0.0] * BUCKETS
    for r in by_bucket:
        # A bucket seen once hardly counts: its share is drawn towards that of all spans.
        weights[r["bucket"]] = math.log((r["yes"] + yes / (yes + no)) / yes) - math.log((r["no"] + no / (yes + no)) / no)
    return weights, math.log(yes / no)


def find_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Personal data in every whole text.

    Returns one row per row of ``docs``: doc_id and spans, an array of (start, kind, end,
    plain) in order of start and kind, where kind is a position in ``KINDS``, positions count
    code points, the end is exclusive, and ``plain`` tells spans of the plain patterns from
    those that the classifier added. Spans of one kind never overlap. Null and empty texts
    have no spans; repeated rows are judged alike; an empty table gives an empty result. Other
    columns are ignored.
    """
    found = materialize(spark, candidate_spans(docs), "personal_spans")
    weights, offset = fit_spans(found)
    table = _numbers(weights)

    def accepted(span: Column) -> Column:
        score = F.aggregate(span["features"], F.lit(offset), lambda total, bucket: total + F.get(table, bucket))
        return span["plain"] | (score > 0)

    kept = F.transform(F.filter("spans", accepted), lambda s: F.struct(s["start"], s["kind"], s["end"], s["plain"]))
    return found.select("doc_id", F.array_sort(kept).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def personal_data_report(found: DataFrame) -> DataFrame:
    """Counts of the plain spans by kind, a digest of them, and all spans as text."""
    plain = F.filter("spans", lambda s: s["plain"])

    def number_of(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    counts = [number_of(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(plain), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
