"""Quality rules: one Spark projection compiled from a table of thresholds.

Every measure is a built-in expression over the text, so the scan stays in the JVM, nothing is
shuffled, and a document is judged on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words, as a character class.
BREAKS = r"\x20\x09-\x0D"

#: Function words of languages in Latin script: English, German, French and Spanish; Italian, Portuguese, Dutch,
#: Scandinavian and Slavic ones; Romanian, Hungarian, Finnish, Turkish, Indonesian and Vietnamese.
STOP_WORDS = (
    "the", "and", "of", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "are", "by", "this", "be",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein", "eine", "im", "für", "auf",
    "le", "la", "les", "et", "des", "du", "un", "une", "est", "que", "qui", "dans", "pour", "pas", "sur",
    "el", "los", "las", "y", "en", "de", "del", "por", "con", "una", "para", "su", "al", "no", "se",
    "il", "di", "che", "non", "per", "sono", "della", "gli", "não", "uma", "os", "do", "da", "em", "com", "het", "een", "van", "dat", "niet", "voor",
    "och", "att", "det", "som", "för", "är", "på", "og", "ikke", "til", "af", "się", "nie", "na", "jest", "że", "je", "su", "pro", "jako",
    "și", "să", "este", "cu", "nu", "az", "és", "hogy", "nem", "egy", "ja", "ei", "että", "oli", "ve", "bir", "bu", "için", "ile",
    "yang", "dan", "untuk", "dengan", "ini", "và", "của", "là", "có", "không", "được",
)


@dataclass(frozen=True)
class Rule:
    """Reject a text whose ``measure`` lies outside ``least`` to ``most``.

    The rule holds only for texts of at least ``from_words`` words; ratios of shorter ones say little. With
    ``latin`` it passes texts of which a quarter or more are letters of other scripts.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0
    latin: bool = False


#: Ratios are per word, but for duplicate lines, which are per line with a word.
RULES = (
    Rule("mean_word_length", "chars_per_word", least=2, most=25),
    Rule("symbols", "symbols_per_word", most=0.3),
    Rule("stop_words", "stop_words_per_word", least=0.02, from_words=100, latin=True),
    Rule("duplicate_lines", "dup_lines_per_line", most=0.5, from_words=100),
)


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts per document, as ``doc_id`` and the columns named below; all are 0 for null or empty text.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters of ``#*$%&|<>``;
    ``n_other_letters``: letters of other scripts than Latin; ``n_stop_words``; ``n_lines``: lines with a word; ``n_dup_lines``: such lines equal to an earlier
    one; ``n_repeat_words``: words in five-word windows that occur twice or more in the text, the
    first occurrence included. Windows are compared by a 64-bit hash within one text.
    """
    words = F.array_remove(F.split("t", f"[{BREAKS}]+"), "")
    lines = F.filter(F.split("t", "\n"), lambda x: x.rlike(f"[^{BREAKS}]"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("t")).select(
        "doc_id",
        words.alias("w"),
        lines.alias("lines"),
        F.length(F.regexp_replace("t", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("t", r"[\x00-\u024F\P{L}\p{IsLatin}]+", "")).cast("long").alias("n_other_letters"),
    )
    split = texts.withColumn("hashes", F.transform("w", lambda x: F.xxhash64(x)))
    windows = F.when(
        F.size("w") >= 5,
        F.transform(F.sequence(F.lit(0), F.size("w") - 5), lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(5)])),
    ).otherwise(F.array().cast("array<bigint>"))
    counted = split.select(
        "doc_id",
        "n_symbols",
        "n_other_letters",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.size(F.filter("w", lambda x: x.isin(*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # Only texts that repeat a window sort them; equal hashes then stand side by side.
    by_hash = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    repeated = F.sort_array(
        F.transform(
            F.filter(
                F.transform(
                    "by_hash",
                    lambda x, j: F.struct(
                        x["i"].alias("i"),
                        (
                            ((j > 0) & (F.get("by_hash", j - 1)["h"] == x["h"]))
                            | F.coalesce(F.get("by_hash", j + 1)["h"] == x["h"], F.lit(False))
                        ).alias("twice"),
                    ),
                ),
                lambda x: x["twice"],
            ),
            lambda x: x["i"],
        )
    )
    # Each repeated window adds the words that no earlier repeated window holds.
    added = F.transform("repeated", lambda i, j: F.when(j == 0, 5).otherwise(F.least(F.lit(5), i - F.get("repeated", j - 1))))
    covered = F.aggregate(added, F.lit(0).cast("long"), lambda total, x: total + x)
    return (
        counted.withColumn("by_hash", by_hash)
        .withColumn("repeated", repeated)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
        .drop("windows", "by_hash", "repeated")
    )


def _ratios() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_words_per_word": F.col("n_stop_words") / words,
        "dup_lines_per_line": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that the measured document breaks, in the order of the table."""
    ratios = _ratios()
    broken = []
    for rule in rules:
        value, bad = ratios[rule.measure], F.lit(False)
        if rule.least is not None:
            bad = bad | (value < rule.least)
        if rule.most is not None:
            bad = bad | (value > rule.most)
        if rule.latin:
            bad = bad & (4 * F.col("n_other_letters") < F.col("word_chars"))
        broken.append(F.when(bad & (F.col("n_words") >= rule.from_words), F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict per input row; repeated rows give repeated results.

    ``base_failed``: under 10 words, or over a fifth of the words in repeated five-word windows (so
    null and empty texts fail). ``failed_rules``: names of the broken rules. ``kept``: neither.
    The rule on stop words judges languages in Latin script. Those that STOP_WORDS does not cover can break it;
    texts in other scripts cannot.
    """
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        measure(docs, doc_id, text)
        .withColumn("base_failed", base_failed)
        .withColumn("failed_rules", failed_rules(rules))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
