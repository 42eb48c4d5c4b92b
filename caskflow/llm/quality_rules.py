"""Quality rules whose cutoffs keep false rejections under a proven limit.

Text measures are counted for every document. Documents labelled as good then test each
cutoff of each rule within each language: a cutoff is allowed when an exact binomial test,
corrected for the number of cutoffs tried, shows that it rejects fewer good documents than
the limit. The strictest allowed cutoff applies; where the labels prove nothing, nothing is
rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.functions.tdist import regularized_beta
from caskflow.llm.words import SEPARATORS, WORD, text_or_empty
from caskflow.session import materialize

LEAST_WORDS = 50
# Cutoffs that are tried, for shares between 0 and 1.
CUTOFFS = [0.01, 0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def repeated_window_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, for an array of words.

    Windows are sorted by hash, so equal ones stand side by side; then each repeated window
    adds the words that the one before it doesn't cover."""

    def count(w: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("hash"), i.alias("at")),
        )

        def covered(s: Column) -> Column:
            again = F.filter(
                s,
                lambda x, k: (x["hash"] == F.get(s, k - 1)["hash"]) | (x["hash"] == F.get(s, k + 1)["hash"]),
            )
            return F.aggregate(
                F.sort_array(F.transform(again, lambda x: x["at"])),
                F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
                lambda seen, at: F.struct(
                    (seen["words"] + F.least(F.lit(3), at - seen["last"])).alias("words"), at.alias("last")
                ),
            )["words"]

        # One-element arrays bind an intermediate result to a name, so it is computed once.
        return F.when(F.size(w) > 3, F.transform(F.array(F.sort_array(windows)), covered)[0]).otherwise(0)

    return F.transform(F.array(words), count)[0]


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang and the counts that the rules use; a null text has no words."""
    text = text_or_empty(docs["text"])
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    by_words = F.transform(
        F.array(words), lambda w: F.struct(F.size(w).alias("n"), repeated_window_words(w).alias("repeated"))
    )[0]
    by_lines = F.transform(
        F.array(lines), lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))
    )[0]
    return docs.select(
        "doc_id",
        "lang",
        by_words.alias("by_words"),
        by_lines.alias("by_lines"),
        F.char_length(F.regexp_replace(text, SEPARATORS, "")).alias("word_chars"),
        F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).alias("n_symbols"),
    ).select(
        "doc_id",
        "lang",
        F.col("by_words.n").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.col("by_lines.n").cast("long").alias("n_lines"),
        (F.col("by_lines.n") - F.col("by_lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("by_words.repeated").cast("long").alias("n_repeat_words"),
    )


def share(rule: str) -> Column:
    """The measure of a rule: a part of the text, 0 for a text without words."""
    part, whole = RULES[rule]
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def allowed_cutoffs(measures: DataFrame, labels: DataFrame, limit: float, risk: float) -> DataFrame:
    """The strictest allowed cutoff of each rule, one row per language: stratum and a column
    for each rule (null where no cutoff is allowed).

    The good documents that all rules together reject stay under ``limit`` in every
    language, with a probability of at least 1 - ``risk``."""
    good = labels.where(F.col("quality") == 1).select(F.col("doc_id").alias("id")).distinct()
    tried = F.array(*[F.lit(c) for c in CUTOFFS])

    def level(measure: Column) -> Column:
        """How many cutoffs reject the document."""
        return F.size(F.filter(tried, lambda cutoff: measure >= cutoff))

    levels = F.array(*[F.struct(F.lit(r).alias("rule"), level(share(r)).alias("level")) for r in RULES])
    counted = (
        measures.join(good, F.col("doc_id") == F.col("id"), "left_semi")
        .select(F.coalesce("lang", F.lit("")).alias("stratum"), F.explode(levels).alias("found"))
        .groupBy("stratum", "found.rule", "found.level")
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    counted = materialize(measures.sparkSession, counted, "rule_levels")
    tests = (
        counted.select("stratum", "rule", "documents", "level", F.explode(F.sequence(F.lit(1), F.lit(len(CUTOFFS)))).alias("cutoff"))
        .groupBy("stratum", "rule", "cutoff")
        .agg(
            F.sum("documents").alias("good"),
            F.sum(F.when(F.col("level") >= F.col("cutoff"), F.col("documents")).otherwise(0)).alias("rejected"),
        )
    )
    number = counted.select(F.countDistinct("stratum")).first()[0] * len(RULES) * len(CUTOFFS)
    # Chance of so few rejections if the true share of good documents rejected were the limit.
    chance = regularized_beta(F.lit(1 - limit / len(RULES)), F.col("good") - F.col("rejected"), F.col("rejected") + 1)
    proven = tests.where(F.col("rejected") < F.col("good")).where(chance <= risk / max(1, number))
    return proven.groupBy("stratum").agg(
        *[F.min(F.when(F.col("rule") == r, F.element_at(tried, F.col("cutoff")))).alias(f"{r}_cutoff") for r in RULES]
    )


def judge_quality(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, limit: float = 0.02, risk: float = 0.05
) -> DataFrame:
    """Measures of every document, and whether it is kept.

    ``base_failed``: fewer than 50 words, or more than half of the words in repeated
    three-word windows. ``kept``: not base_failed and under every allowed cutoff of the
    document's language. Null texts have no words and fail; documents without a language form
    a stratum of their own; rows may repeat; other columns are ignored.
    """
    measures = materialize(spark, text_measures(docs), "text_measures")
    # A few rows on disk, so Spark knows the size and broadcasts them.
    cutoffs = materialize(spark, allowed_cutoffs(measures, labels, limit, risk), "rule_cutoffs")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    over = F.lit(False)
    for rule in RULES:
        over = over | F.coalesce(share(rule) >= F.col(f"{rule}_cutoff"), F.lit(False))
    return measures.join(cutoffs, F.coalesce("lang", F.lit("")) == F.col("stratum"), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~over).alias("kept"),
    )
