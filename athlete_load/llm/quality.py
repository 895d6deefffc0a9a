"""Rule-based text quality: one table of thresholds, compiled into one projection.

``measures`` turns a text into counts with built-in functions only. ``RULES``
bounds ratios of those counts; ``quality_flags`` compiles the table into column
expressions, so that a document is judged in the pass that reads it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, French, German and Spanish. Running text
# has many of them; word lists, tables and codes have few. They say nothing about
# texts in other scripts, whose words count as ``n_latin_words`` 0.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "on", "are", "as", "with", "be", "by",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "dans", "pour", "pas", "sur", "est",
    "der", "die", "das", "und", "ein", "eine", "den", "von", "zu", "mit", "ist", "im", "nicht", "für", "auf",
    "el", "los", "las", "y", "en", "por", "con", "una", "para", "se", "no", "al", "lo", "como",
)


@dataclass(frozen=True)
class Rule:
    """Keep a text when ``measure / per`` lies within [least, most], or ``per`` is 0."""

    name: str
    measure: str
    per: str
    least: float = 0.0
    most: float = float("inf")


RULES = (
    Rule("word_length", "word_chars", "n_words", least=2.0, most=15.0),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("exclamations", "n_exclamations", "n_words", most=0.3),
    Rule("stop_words", "n_stop_words", "n_latin_words", least=0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WHITE = r"[\\x20\\x09-\\x0D]+"

# Three-word windows as sorted numbers, the hash in the upper bits and the position
# in the lower ones (as many as the number of words needs): equal windows are neighbours.
_WINDOWS = """
CASE WHEN size(words) < 4 THEN array() ELSE
sort_array(transform(sequence(0, size(words) - 3),
  i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | i)) END
"""
# Windows with equal hashes, sorted by their words: only equal words make a repeat.
_LIKELY = """
sort_array(transform(
  filter(windows, (w, j) -> shiftrightunsigned(w, bits) <=> shiftrightunsigned(get(windows, j + 1), bits)
                         OR shiftrightunsigned(w, bits) <=> shiftrightunsigned(get(windows, j - 1), bits)),
  w -> struct(slice(words, cast(w & (shiftleft(1L, bits) - 1) AS int) + 1, 3) AS words,
              w & (shiftleft(1L, bits) - 1) AS at)))
"""
_REPEATED_AT = """
sort_array(transform(
  filter(likely, (w, j) -> w.words <=> get(likely, j + 1).words OR w.words <=> get(likely, j - 1).words),
  w -> w.at))
"""
# Words covered by the repeated windows: up to the next one, three at most.
_COVERED = """
aggregate(transform(repeated_at, (i, j) -> least(3, coalesce(get(repeated_at, j + 1) - i, 3))),
          0L, (total, n) -> total + n)
"""


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` reduced to a struct column ``doc`` and the counts of each text.

    A null text has no words. Words are runs of characters other than ASCII
    white space; lines are split at newlines and count when they hold a word.
    ``n_latin_words`` is the number of words, or 0 where over half the
    characters in words are letters of other scripts.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    others = F.struct(*[c for c in docs.columns if c != text]).alias("doc")
    split = docs.select(others, body.alias("body")).select(
        "doc", "body",
        F.expr(f"array_remove(split(body, '{_WHITE}'), '')").alias("words"),
        F.expr(r"filter(split(body, '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')").alias("lines"))
    split = split.withColumn("bits", F.expr("length(bin(size(words)))"))
    stop_words = ", ".join(f"'{w}'" for w in STOP_WORDS)
    word_chars = (F.length("body") - F.regexp_count("body", F.lit(r"[\x20\x09-\x0D]"))).cast("long")
    counted = split.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        word_chars.alias("word_chars"),
        F.regexp_count("body", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("body", F.lit("!")).cast("long").alias("n_exclamations"),
        F.expr(f"cast(size(filter(words, w -> lower(w) IN ({stop_words}))) AS long)").alias("n_stop_words"),
        # Latin texts have no match here, which makes this cheaper than counting their letters.
        F.when(2 * F.regexp_count("body", F.lit(r"[\p{L}&&[^\p{IsLatin}]]")) <= word_chars, F.size("words"))
        .otherwise(0).cast("long").alias("n_latin_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "words", "bits", F.expr(_WINDOWS).alias("windows"))
    likely = counted.withColumn("likely", F.expr(_LIKELY)).drop("windows", "bits", "words")
    found = likely.withColumn("repeated_at", F.expr(_REPEATED_AT)).drop("likely")
    return found.withColumn("n_repeat_words", F.expr(_COVERED)).drop("repeated_at")


def verdict(rules: Sequence[Rule]) -> Column:
    """The names of the rules that a measured text breaks, as an array column."""
    broken = []
    for rule in rules:
        ratio = F.col(rule.measure) / F.col(rule.per)
        fails = (F.col(rule.per) > 0) & ~ratio.between(rule.least, rule.most)
        broken.append(F.when(fails, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def quality_flags(docs: DataFrame, rules: Sequence[Rule] = RULES, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Judge every row: its counts, the broken rules, and whether it is kept.

    ``base_failed`` marks texts of under 50 words, null and empty ones included,
    and texts where over half the words lie in repeated three-word windows. Such
    texts, and texts that break a rule, aren't kept. Repeated rows are judged
    alike, each giving a row; columns besides id and text are not looked at.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measures(docs.select(doc_id, text), text).select(
        F.col("doc").getField(doc_id).alias(doc_id),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), verdict(rules).alias("broken_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
