"""Quality rules for documents: repetition inside a text, and lines that a whole host repeats.

Everything here is built from Spark's own functions.  A host's boilerplate is found by
counting, for each normalised line, the different documents of the host that have it.
Such lines are taken out, and a document of which too little is left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm.stored import keyed, with_results
from stopwise.sources.tables import table_path

MIN_WORDS = 10
# Highest share of words in repeated five-word windows.
MAX_REPEATED_PERCENT = 20
# A line is boilerplate if so many different documents of a host have it, however large the host is.
MIN_LINE_DOCUMENTS = 50
# A document is depleted if less than this share of its characters is left.
MIN_CHARS_LEFT = 0.2

_SPACES = " \t\n\x0b\f\r"
_SPACE_RUN = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 5


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it for each element."""
    return F.transform(F.array(value), use)[0]


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, "")).cast("bigint")


def _windows(words: Column) -> Column:
    """Hash of the five words from each word that has four after it."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _let(
        hashes,
        lambda h: F.when(
            F.size(h) >= _WINDOW,
            F.transform(
                F.sequence(F.lit(1), F.size(h) - (_WINDOW - 1)),
                lambda i: F.xxhash64(*[F.get(h, i + (k - 1)) for k in range(_WINDOW)]),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )


def _covered(windows: Column) -> Column:
    """Number of words in the windows that occur twice or more."""

    def repeated(ordered: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(ordered, a)["h"] == F.get(ordered, b)["h"], F.lit(False))
        twice = F.filter(
            F.transform(ordered, lambda w, j: F.when(same(j, j - 1) | same(j, j + 1), w["i"])), lambda i: i.isNotNull()
        )
        return F.array_sort(twice)

    def total(places: Column) -> Column:
        following = F.slice(places, 2, F.greatest(F.size(places), F.lit(1)))
        steps = F.zip_with(places, following, lambda a, b: F.least(F.lit(_WINDOW), F.coalesce(b - a, F.lit(_WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda n, step: n + step)

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(_let(ordered, repeated), total)


def text_measures(text: Column) -> Column:
    """Counts of a text's words, characters, symbols and repetitions, as one struct."""
    words = F.filter(F.split(text, _SPACE_RUN), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    windows = lambda w: _let(
        _windows(w), lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), _covered(g)).otherwise(F.lit(0))
    )
    return F.struct(
        _length_without(text, _SPACES).alias("word_chars"),
        (F.length(text) - _length_without(text, _SYMBOLS)).alias("n_symbols"),
        _let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("bigint").alias("n_dup_lines"),
        _let(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n"), windows(w).cast("bigint").alias("repeated"))).alias("words"),
    )


def _normal(line: Column) -> Column:
    """Hash of a line without regard to case, digits and outer spaces."""
    return F.xxhash64(F.trim(F.lower(F.translate(line, "0123456789", "0000000000"))))


def boilerplate_lines(rows: DataFrame) -> DataFrame:
    """Hashes of the host's boilerplate lines in each ``host`` and ``version`` of a text that has any."""
    lines = F.transform(F.filter(F.split("text", "\n"), lambda x: _length_without(x, _SPACES) > 0), _normal)
    # Copies of a text count as one document, so that a clean text copied often is no boilerplate.
    by_text = rows.select("host", "version", F.explode(F.array_distinct(lines)).alias("line")).distinct()
    common = by_text.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_LINE_DOCUMENTS)
    return (
        by_text.join(common.select("host", "line"), ["host", "line"])
        .groupBy("host", "version")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def judge_quality(docs: DataFrame, host: str = "source") -> DataFrame:
    """Every document without its host's boilerplate lines, with its measures, ``base_failed``, and ``kept``, the verdict of all rules.

    A text fails the base rules with fewer than ten words, or with more than a
    fifth of them in five-word windows that it repeats.  It is kept if it passes
    them and is not depleted by the removal of boilerplate.  The measures are those
    of the whole text.  A null text is an empty one, rows without a host share one, and an input column
    with the name of a result is replaced.
    """
    rows = keyed(docs).withColumn("host", F.coalesce(F.col("row")[host].cast("string"), F.lit("")))
    measured = rows.select("host", "version", "row", text_measures(F.col("text")).alias("m"))
    judged = measured.join(boilerplate_lines(rows), ["host", "version"], "left")
    n, repeated, chars = F.col("m.words.n"), F.col("m.words.repeated"), F.col("m.word_chars")
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
    own = F.filter(F.split(F.col("row.text"), "\n"), lambda x: ~F.array_contains("boilerplate", _normal(x)))
    judged = judged.withColumn("own_text", F.when(F.col("boilerplate").isNull(), F.col("row.text")).otherwise(F.array_join(own, "\n")))
    left = F.when(F.col("boilerplate").isNull(), chars).otherwise(_length_without(F.col("own_text"), _SPACES))
    return with_results(
        judged,
        {
            "text": F.col("own_text"),
            "n_words": n,
            "word_chars": chars,
            "n_symbols": F.col("m.n_symbols"),
            "n_dup_lines": F.col("m.n_dup_lines"),
            "n_repeat_words": repeated,
            "base_failed": failed,
            "kept": ~failed & (left >= MIN_CHARS_LEFT * chars),
        },
    )


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document, and a checksum of its text without boilerplate."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text", "source")
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return judge_quality(docs).withColumn("kept_sha256", kept).drop("text", "source")
