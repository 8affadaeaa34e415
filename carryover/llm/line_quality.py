"""Line-level document cleaning and quality filtering.

Document-level filtering either drops a good article because of its navigation menu or keeps the
menu with the article. Instead, lines are filtered first, using the rules of Raffel et al. (2020)
and Penedo et al. (2023), and each document is scored by the fraction of text removed. No shuffle
is required.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    expr,
    greatest,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from carryover.llm.frames import column, pack_record, unpack_record
from carryover.llm.texts import make_text_udf

# Predicate on a trimmed, non-blank line that is true if the line should be removed.
LineRule = Callable[[Column], Column]

SPACES = " \t\n\v\f\r"
SYMBOLS = "[#*$%&|<>]"

# Common link and button labels, and phrases from cookie, legal and sign-up notices.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "main menu",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_WORD = r"[^\x20\x09-\x0D]+"
_MENU_SEPARATOR = "[|»›·•]| [>/] "
_SENTENCE_END = r"""[。！？।؟]|[.!?…]["'”’»)\]]*+(?:\s|\z)"""

_WORDS_PER_MENU_ITEM = 4
_MAX_NOTICE_LENGTH = 200
_MOST_MARKS_PERCENT, _HARMLESS_MARKS = 20, 5


def is_navigation(line: Column) -> Column:
    """Match a standalone link label, or a menu or breadcrumb with at least three short items."""
    separator_count = regexp_count(line, lit(_MENU_SEPARATOR))
    word_count = regexp_count(regexp_replace(line, _MENU_SEPARATOR, " "), lit(_WORD))
    is_menu = (separator_count >= 2) & (
        word_count <= _WORDS_PER_MENU_ITEM * (separator_count + 1)
    )
    return is_menu | line.rlike(
        rf"(?i)\A\P{{L}}*+(?:{'|'.join(NAVIGATION_LABELS)})\P{{L}}*+\z"
    )


def is_boilerplate(line: Column) -> Column:
    """Match a short line with a boilerplate phrase. Longer paragraphs that mention one are kept."""
    phrases = "|".join(BOILERPLATE_PHRASES)
    return (length(line) <= _MAX_NOTICE_LENGTH) & line.rlike(f"(?i){phrases}")


def is_badly_punctuated(line: Column) -> Column:
    """Match a line with no sentence terminator, or with over 20% ASCII punctuation and symbols."""
    threshold = greatest(
        length(line) * (_MOST_MARKS_PERCENT / 100), lit(_HARMLESS_MARKS)
    )
    return ~line.rlike(_SENTENCE_END) | (
        regexp_count(line, lit(r"\p{Punct}")) > threshold
    )


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


def _first_failed_rule(line: Column, rules: Mapping[str, LineRule]) -> Column:
    """Return the name of the first rule a trimmed line fails, or null if it passes or is blank."""
    failed_rule = when(line == "", lit(None).cast("string"))
    for name, rule in rules.items():
        failed_rule = failed_rule.when(rule(line), name)
    return failed_rule


def get_removed_lines(
    documents: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the lines that :func:`clean_lines` removes, so they can be audited or restored.

    Each row has the document's ``key_col``, the zero-based ``line_no``, the first failed ``rule``
    and the original, untruncated ``line``. Null or empty texts produce no rows, duplicate input
    rows produce duplicate output, and other columns are ignored.
    """
    lines = posexplode(split(column(text_col), "\n")).alias("line_no", "line")
    rule = _first_failed_rule(btrim("line", lit(SPACES)), rules).alias("rule")
    lines_df = documents.select(column(key_col).alias("key"), lines)
    evaluated_df = lines_df.select("key", "line_no", rule, "line")
    return evaluated_df.where("rule IS NOT NULL").withColumnRenamed("key", key_col)


def clean_lines(
    documents: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that fail a rule and flag each document by the fraction of text removed.

    Text is split on line feeds. Blank lines and line order are preserved. All rows and columns are
    returned, including duplicates, with ``text_col`` rewritten and these columns added or replaced:

    - ``lines_removed``: the number of lines removed.
    - ``removed_by``: the removed line counts, grouped by first failed rule.
    - ``lost_share``: the fraction of code points removed, measured on trimmed lines.
    - ``kept``: true if some text remains and ``lost_share`` is at most ``max_lost_share``.

    Null text stays null. Both null and empty texts have nothing removed and ``kept`` set to false.
    Every line is evaluated regardless of text length. Empty input returns an empty DataFrame.
    """

    def evaluate_line(line: Column) -> Column:
        return struct(
            _first_failed_rule(line, rules).alias("rule"), length(line).alias("size")
        )

    def sum_sizes(array_col: str) -> Column:
        return expr(f"aggregate({array_col}.size, 0L, (total, size) -> total + size)")

    def count_failures(name: str) -> Column:
        return size(F.filter("failures.rule", lambda rule: rule == name)).alias(name)

    lines = split(coalesce(column(text_col), lit("")), "\n").alias("lines")
    trimmed_lines = transform("lines", lambda line: btrim(line, lit(SPACES)))
    evaluated_df = (
        documents.select(pack_record(documents), lines)
        .withColumn("verdicts", transform(trimmed_lines, evaluate_line))
        .withColumn(
            "failures", expr("filter(verdicts, verdict -> verdict.rule IS NOT NULL)")
        )
        .withColumns({"size": sum_sizes("verdicts"), "lost": sum_sizes("failures")})
    )
    valid_lines = expr("filter(lines, (line, place) -> verdicts[place].rule IS NULL)")
    cleaned_text = when(col("lost") > 0, array_join(valid_lines, "\n"))
    lost_share = expr("lost / greatest(size, 1)")
    output_cols = {
        text_col: cleaned_text.otherwise(col("record")[text_col]),
        "lines_removed": size("failures"),
        "removed_by": struct(*map(count_failures, rules)),
        "lost_share": lost_share,
        "kept": expr("lost < size") & (lost_share <= max_lost_share),
    }
    return unpack_record(evaluated_df, output_cols)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a dense integer code to each distinct pair of non-negative 32-bit integers."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _compute_word_statistics(texts: pa.Array) -> pa.StructArray:
    """Count the words, word characters and words in repeated trigrams for each text.

    Word IDs are scoped to each text, so a trigram that spans two texts never counts as repeated.
    """
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word)
    text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_ids = _factorize_pairs(text_ids, words.dictionary_encode().indices.to_numpy())
    trigram_ids = _factorize_pairs(
        _factorize_pairs(word_ids[:-2], word_ids[1:-1]), word_ids[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True
    weights = {
        "n_words": None,
        "word_chars": pc.utf8_length(words).to_numpy(),
        "n_repeat_words": is_repeated,
    }
    sums = [
        np.bincount(text_ids, value, len(texts)).astype(np.int64)
        for value in weights.values()
    ]
    return pa.StructArray.from_arrays(sums, list(weights))


def with_text_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add five statistics computed over the full text, splitting words on ASCII whitespace.

    - ``n_words``: the number of words.
    - ``word_chars``: the number of code points in words.
    - ``n_symbols``: the number of ``# * $ % & | < >`` characters.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in trigrams that occur more than once.

    All are 0 for null or empty text. Existing columns with these names are replaced. All rows and
    other columns are preserved.
    """
    text = coalesce(col("record")[text_col], lit(""))
    word_stat_names = ("n_words", "word_chars", "n_repeat_words")
    word_stats_udf = make_text_udf(
        lambda: _compute_word_statistics,
        ", ".join(f"{name} bigint" for name in word_stat_names),
    )
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    stats_df = documents.select(pack_record(documents)).withColumns(
        {"words": word_stats_udf(text), "filled": non_blank_lines}
    )
    output_cols = {
        **{name: col("words")[name] for name in word_stat_names},
        "n_symbols": regexp_count(text, lit(SYMBOLS)).cast("bigint"),
        "n_dup_lines": expr("bigint(size(filled) - size(array_distinct(filled)))"),
    }
    return unpack_record(stats_df, output_cols)
