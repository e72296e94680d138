"""Document quality rules: one table of thresholds, compiled into Spark expressions.

Every measure and every threshold is a built-in column expression, so a scan,
a projection and a filter are all that Spark plans; no user function runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regcycle.llm.tables import free_name

SPACE = r"\x20\x09-\x0D"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "as", "be", "on", "by", "this", "are", "from",
    "de", "la", "le", "les", "des", "et", "en", "un", "une", "du", "que", "qui", "dans", "pour", "par", "sur", "est",
    "der", "die", "das", "und", "den", "dem", "von", "zu", "mit", "sich", "ein", "eine", "nicht", "ist", "auf",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "para", "es",
)

#: (measure, least, most); None leaves that side open. A document is kept if every measure is within its limits.
RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_chars", 2.0, 14.0),
    ("symbols_per_word", None, 0.25),
    ("stop_word_share", 0.04, None),
    ("upper_case_share", None, 0.4),
    ("duplicate_line_share", None, 0.5),
    ("ellipsis_line_share", None, 0.3),
)


def _repeated_words(words: Column, keys: Column, mask: Column) -> Column:
    """Words covered by three-word windows that occur twice or more.

    ``keys`` holds, sorted, one number per window: its hash above, its place
    below ``mask``.  Equal windows are neighbours there, and their words are
    compared before they count.
    """
    place = lambda i: F.get(keys, i).bitwiseAND(mask).cast("int")
    window = lambda i: F.slice(words, place(i) + 1, F.lit(3))
    near = F.filter(
        F.when(F.size(keys) > 1, F.sequence(F.lit(1), F.size(keys) - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.get(keys, i).bitwiseXOR(F.get(keys, i - 1)).between(0, mask),
    )
    alike = F.filter(near, lambda i: window(i) == window(i - 1))
    starts = F.sort_array(F.array_distinct(F.flatten(F.transform(alike, lambda i: F.array(place(i - 1), place(i))))))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("covered"), F.lit(-3).alias("last")),
        lambda seen, at: F.struct((seen["covered"] + F.least(F.lit(3), at - seen["last"])).alias("covered"), at.alias("last")),
        lambda seen: seen["covered"].cast("long"),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it.

    A name given by an earlier projection would not do: where Spark moves a
    filter below that projection, it puts the whole expression in its place.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def measures_of(text: Column) -> Column:
    """A struct of counts and ratios of a text, as one expression.

    Words are runs of characters other than ASCII white space.  A null or
    empty text has no words, and its ratios are 0.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    share = lambda part, whole: F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))

    def repeats(words: Column) -> Column:
        # Not null by its type, so that the array made with it is sorted as plain numbers.
        mask = F.coalesce((F.pow(F.lit(2.0), F.ceil(F.log2(F.size(words) + F.lit(2)))) - 1).cast("long"), F.lit(0).cast("long"))
        places = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
        key = lambda i, mask: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))
        return _let(mask, lambda mask: _let(F.sort_array(F.transform(places, lambda i: key(i, mask))), lambda keys: _repeated_words(words, keys, mask)))

    def counted(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.char_length(text) - F.regexp_count(text, F.lit(f"[{SPACE}]"))).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeats(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_upper"),
            F.size(lines).alias("n_lines"),
            F.size(F.filter(lines, lambda x: x.endswith("...") | x.endswith("…"))).alias("n_ellipsis_lines"),
        )

    def measured(c: Column) -> Column:
        return F.struct(
            *(c[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
            share(c["word_chars"], c["n_words"]).alias("mean_word_chars"),
            share(c["n_symbols"], c["n_words"]).alias("symbols_per_word"),
            share(c["n_stop_words"], c["n_words"]).alias("stop_word_share"),
            share(c["n_upper"], c["word_chars"]).alias("upper_case_share"),
            share(c["n_dup_lines"], c["n_lines"]).alias("duplicate_line_share"),
            share(c["n_ellipsis_lines"], c["n_lines"]).alias("ellipsis_line_share"),
        )

    return _let(words, lambda words: _let(lines, lambda lines: _let(counted(words, lines), measured)))


def verdict(measures: Column, rules=RULES) -> Column:
    """True if every measure named in ``rules`` lies within its limits."""
    kept = F.lit(True)
    for name, least, most in rules:
        if least is not None:
            kept = kept & (measures[name] >= least)
        if most is not None:
            kept = kept & (measures[name] <= most)
    return kept


def assess(docs: DataFrame, rules=RULES, min_words: int = 50, max_repeat_percent: int = 50, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``measures``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of the words in repeated three-word windows.
    ``kept``: not ``base_failed``, and within all ``rules``.  These replace
    input columns of the same names.  Null, empty and
    repeated rows are each assessed by themselves; an empty table stays empty.
    """
    failed = lambda m: (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
    judged = _let(measures_of(F.col(f"`{text_col}`")), lambda m: F.struct(m.alias("measures"), failed(m).alias("base_failed"), (~failed(m) & verdict(m, rules)).alias("kept")))
    name = free_name(docs.columns, "judged")
    own = [c for c in docs.columns if c.lower() not in ("measures", "base_failed", "kept")]
    return docs.withColumn(name, judged).select(*(F.col(f"`{c}`") for c in own), F.col(f"{name}.*"))
