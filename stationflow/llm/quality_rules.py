"""Quality rules by distribution divergence, as DataFrame expressions only.

Each document's histogram of character classes and of common words is compared with its language's reference, the
mean histogram of good documents, by Jensen-Shannon distance. The references are fixed, so a document's verdict does
not depend on what else the table holds. Texts that pass basic counts but are written in capitals, torn apart by
symbols or made of anything but sentences lie far from it.
Histograms of short texts scatter, so a distance only counts from a minimum length on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = r"[#*$%&|<>]+"
#: Character classes in the order in which they are counted and taken out; the rest is the last class. Plain a to z
#: is the quickest to match and leaves little text for the others.
CLASSES = ("[a-z]+", r"\p{Ll}+", r"\p{Lu}+", r"\p{Nd}+", r"[.,;:!?'\"()\-]+", SYMBOLS)
#: Frequent function words of the languages that have a reference.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf".split(),
    "en": "the of and to in is that for it as was with".split(),
    "es": "de la que el en y a los se del las un".split(),
    "fr": "de la le et les des en un du une que est".split(),
}
#: Mean shares in good documents of 50 or more words: of CLASSES and other characters, of COMMON_WORDS and other words.
REFERENCES = {
    "de": (
        (0.91252, 0.04472, 0.01554, 0.00105, 0.02612, 0.0, 0.00005),
        (0.04924, 0.02592, 0.02108, 0.01513, 0.01351, 0.01053, 0.00901, 0.00867, 0.00726, 0.00699, 0.00574, 0.00591, 0.82101),
    ),
    "en": (
        (0.95225, 0.00005, 0.01733, 0.00112, 0.02921, 0.0, 0.00004),
        (0.04997, 0.02618, 0.02178, 0.01593, 0.01077, 0.0098, 0.00824, 0.0072, 0.00722, 0.00474, 0.00625, 0.00521, 0.82671),
    ),
    "es": (
        (0.86338, 0.09069, 0.01689, 0.00093, 0.0281, 0.0, 0.00002),
        (0.05241, 0.02515, 0.02023, 0.01499, 0.01316, 0.01039, 0.00001, 0.00951, 0.00789, 0.00659, 0.00782, 0.00603, 0.82581),
    ),
    "fr": (
        (0.84807, 0.10342, 0.01758, 0.00172, 0.02912, 0.0, 0.00008),
        (0.05, 0.02742, 0.01981, 0.01497, 0.01236, 0.01179, 0.00993, 0.00855, 0.00738, 0.00636, 0.00588, 0.00564, 0.81991),
    ),
}


@dataclass(frozen=True)
class Limits:
    """What a document must meet to be kept; the distances run from 0 (equal) to 1."""

    min_words: int = 50
    repeat_percent: int = 50
    class_guard: int = 50
    class_distance: float = 0.31
    word_guard: int = 100
    word_distance: float = 0.265


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def with_histograms(documents: DataFrame, text: str, lang: str) -> DataFrame:
    """Adds the words and the two histograms, as counts, in columns that start with ``_``."""
    df = documents.withColumn("_words", words_of(F.coalesce(F.col(text), F.lit(""))))
    df = df.withColumn("_rest0", F.array_join("_words", ""))
    for i, kind in enumerate(CLASSES):
        df = df.withColumn(f"_rest{i + 1}", F.regexp_replace(f"_rest{i}", kind, ""))
    lengths = [F.length(f"_rest{i}") for i in range(len(CLASSES) + 1)]
    classes = [a - b for a, b in zip(lengths, [*lengths[1:], F.lit(0)])]
    known = sorted({w for words in COMMON_WORDS.values() for w in words})
    df = df.withColumn("_found", F.array_join(F.filter("_words", lambda w: w.isin(known)), "  "))
    df = df.withColumn("_found", F.concat(F.lit(" "), "_found", F.lit(" ")))
    listed = F.coalesce(*(F.when(F.col(lang) == k, F.lit(words)) for k, words in COMMON_WORDS.items()))

    def times(word: Column) -> Column:
        spaced = F.concat(F.lit(" "), word, F.lit(" "))
        left = F.length(F.replace(F.col("_found"), spaced, F.lit("")))
        return ((F.length("_found") - left) / F.length(spaced)).cast("int")

    df = df.withColumns({"_classes": F.array(*classes), "_common": F.transform(listed, times)})
    others = F.size("_words") - F.aggregate("_common", F.lit(0), lambda a, x: a + x)
    return df.withColumn("_common", F.array_append("_common", others))


def references(spark: SparkSession) -> DataFrame:
    """The reference histograms: a row per language."""
    names = ("_lang", "_class_reference", "_common_reference")
    rows = [
        F.struct(*(F.lit(list(x) if isinstance(x, tuple) else x).alias(n) for n, x in zip(names, (lang, *shares))))
        for lang, shares in REFERENCES.items()
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))


def js_distance(counts: Column, reference: Column) -> Column:
    """The Jensen-Shannon distance, to base 2, between counts and a distribution."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)

    def part(x: Column, mean: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)

    shares = F.transform(counts, lambda x: x / total)
    parts = F.zip_with(shares, reference, lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def with_repeats(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: the words inside three-word windows that the text has twice or more."""
    starts = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))
    df = df.withColumn(
        "_windows", F.transform(starts, lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    )
    numbered = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = df.withColumn("_sorted", F.when(some, F.sort_array(numbered)))

    def repeated(x: Column, i: Column) -> Column:
        return (x.h == F.get("_sorted", i - 1).h) | (x.h == F.get("_sorted", i + 1).h)

    df = df.withColumn("_at", F.sort_array(F.transform(F.filter("_sorted", repeated), lambda x: x.i)))
    covered = F.transform("_at", lambda p, i: F.least(F.coalesce(F.get("_at", i + 1) - p, F.lit(3)), F.lit(3)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def judge_quality(
    documents: DataFrame, text: str = "text", lang: str = "lang", limits: Limits = Limits()
) -> DataFrame:
    """``documents`` with their counts, distances, ``base_failed`` and ``kept``.

    Null texts have no words and fail. The distances are null, and decide nothing, for texts under the
    guards' numbers of words and for languages without a reference. Rows are judged one by one, so repeated
    rows get equal verdicts; result columns replace input columns of the same names.
    """
    given = documents.columns
    few = F.broadcast(references(documents.sparkSession))
    df = with_repeats(with_histograms(documents, text, lang))
    lines = F.filter(
        F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\f\r")) != ""
    )
    df = df.withColumn("_lines", lines)
    counts = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length("_rest0").cast("long"),
        "n_symbols": F.col("_classes")[CLASSES.index(SYMBOLS)].cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }
    df = df.withColumns(counts).join(few, F.col(lang) == F.col("_lang"), "left")  # a row per known language
    few_words = F.col("n_words") < limits.min_words
    base_failed = few_words | (100 * F.col("n_repeat_words") > limits.repeat_percent * F.col("n_words"))

    def distance(counted: str, reference: str, guard: int) -> Column:
        return F.when(F.col("n_words") >= guard, js_distance(F.col(counted), F.col(reference)))

    df = df.withColumns(
        {
            "base_failed": base_failed,
            "class_distance": distance("_classes", "_class_reference", limits.class_guard),
            "word_distance": distance("_common", "_common_reference", limits.word_guard),
        }
    )
    # One comparison for all rules: as it needs the references, a filter on it stays above their join and does not
    # repeat the counting below.
    worst = F.greatest(
        F.when(F.col("base_failed"), 2.0).otherwise(0.0),
        F.col("class_distance") / limits.class_distance,
        F.col("word_distance") / limits.word_distance,
    )
    results = [*counts, "n_repeat_words", "base_failed", "class_distance", "word_distance"]
    return df.select(*[c for c in given if c not in (*results, "kept")], *results, (worst <= 1.0).alias("kept"))
