"""Rule-based quality verdicts, computed in one Spark projection.

A table of thresholds is compiled into column expressions over text measures:
lengths, symbols, stop words, repeated lines and repeated word windows.  No
user function runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.store import documents

SPACES = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8

#: Very frequent short words of prose in these languages.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to in a is that for on are this with by at it be was an or from "
    "der die und das den von zu mit im auf für ist ein eine nicht dem des als sich "
    "le la les de et un une du en est que dans au pour qui ne pas sur "
    "el los las y del por con se no su lo para al mi más"
).split()


def ratio(a: Column, b: Column) -> Column:
    """a / b, or null where b is 0."""
    return a / F.nullif(b, F.lit(0))


@dataclass(frozen=True)
class Rule:
    """A document fails when the measure is below ``least`` or above ``most``.

    ``measure`` makes a column from the struct of measures; ``base`` rules are
    also reported apart from the others."""

    name: str
    measure: Callable[[Column], Column]
    least: float = float("-inf")
    most: float = float("inf")
    base: bool = False

    def failed(self, measured: Column) -> Column:
        """Whether the rule fails.  A measure that cannot be computed does not fail."""
        return F.coalesce(~self.measure(measured).between(self.least, self.most), F.lit(False))


RULES = (
    Rule("too_few_words", lambda m: m["n_words"], least=20, base=True),
    Rule("repeated_windows", lambda m: 100 * m["n_repeat_words"] - 30 * m["n_words"], most=0, base=True),
    Rule("word_length", lambda m: ratio(m["word_chars"], m["n_words"]), least=2, most=15),
    Rule("symbols", lambda m: ratio(m["n_symbols"], m["n_words"]), most=0.5),
    Rule("stop_words", lambda m: ratio(m["n_stop_words"], F.when(m["has_stop_words"], m["n_words"])), least=0.01),
    Rule("repeated_lines", lambda m: ratio(m["n_dup_lines"], m["n_lines"]), most=0.5),
)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Words covered by a window of ``size`` words, a power of two, that occurs twice or more in ``words``.

    Windows are compared by a hash, built from the hashes of their halves."""

    def hashes(halves: Column, width: int) -> Column:
        if width == size:
            return F.slice(halves, 1, F.size(words) - size + 1)
        following = F.slice(halves, width + 1, F.size(halves))
        return bound(F.zip_with(halves, following, lambda a, b: F.xxhash64(a, b)), lambda h: hashes(h, 2 * width))

    def covered(starts: Column) -> Column:
        # Each repeated window adds the words up to the next repeated window's start, at most its own size.
        following = F.concat(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))), F.array(F.lit(1 << 30)))
        return F.aggregate(
            F.zip_with(starts, following, lambda a, b: F.least(b - a, F.lit(size))), F.lit(0), lambda x, y: x + y
        )

    def repeated(found: Column) -> Column:
        """``found`` is sorted by hash, so equal windows are neighbours."""
        return F.array_sort(F.transform(
            F.filter(
                F.transform(found, lambda x, i: F.struct(
                    x["at"].alias("at"),
                    (F.get(found, i - 1)["hash"].eqNullSafe(x["hash"])
                     | F.get(found, i + 1)["hash"].eqNullSafe(x["hash"])).alias("again"),
                )),
                lambda x: x["again"],
            ),
            lambda x: x["at"],
        ))

    def count(h: Column) -> Column:
        indexed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            bound(indexed, lambda found: bound(repeated(found), covered))
        )

    return F.when(F.size(words) < size + 1, 0).otherwise(bound(hashes(words, 1), count))


def measures(text: Column, language: Column) -> Column:
    """A struct with every measure of a whole text (null counts as empty).

    ``has_stop_words`` says whether the list of stop words covers its language."""
    text = F.coalesce(text, F.lit(""))

    def of(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.regexp_extract_all(text, F.lit(SYMBOLS), F.lit(0))).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.coalesce(language.isin(*STOP_WORD_LANGUAGES), F.lit(False)).alias("has_stop_words"),
        )

    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return bound(words, lambda w: bound(lines, lambda x: of(w, x)))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, into: str = "quality") -> DataFrame:
    """``docs`` with a struct column: the measures, the names of the ``failed``
    rules, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails; a column named like
    ``into`` is replaced; rows are judged one by one, so repeated rows are too.
    Stop words count only where a column ``lang`` names a language that the
    list covers; texts in other or unknown languages may have none.
    """
    language = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")

    def verdicts(m: Column) -> Column:
        failed = F.array_compact(F.array(*[F.when(r.failed(m), F.lit(r.name)) for r in rules]))
        base = F.array(*[F.lit(r.name) for r in rules if r.base]).cast("array<string>")
        return bound(failed, lambda names: F.struct(
            *[m[name].alias(name) for name in MEASURES],
            names.alias("failed"),
            F.arrays_overlap(names, base).alias("base_failed"),
            (F.size(names) == 0).alias("kept"),
        ))

    return docs.withColumn(into, bound(measures(F.col("text"), language), verdicts))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures and the verdict of every document."""
    return judge(documents(spark, tables_dir, "doc_id", "text", "lang")).select(
        "doc_id",
        *[f"quality.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                         "base_failed", "kept", "failed", "n_stop_words", "n_lines")],
    )
