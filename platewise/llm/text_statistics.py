"""Word, line and character statistics for text columns, computed with Spark built-in functions only.

A word is a sequence of characters other than ASCII whitespace. No step shuffles or is quadratic in the text length.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.columns import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3

# Each character is assigned to the first matching class, or to a final catch-all class. Digits count as lowercase
# because good prose can contain many numbers; numeric tables are detected by their lack of common words instead.
CHARACTER_CLASSES = {
    "space": r"[\x20\x09-\x0D]",
    "lower": r"[\p{Ll}\p{N}]",
    "upper": r"\p{Lu}",
    "symbol": SYMBOL_PATTERN,
    "pause": r"[.,;:]",
    "punctuation": r"\p{P}",
    "caseless": r"[\p{L}\p{M}]",
}


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    The optimizer may inline a regular column's expression into every filter or lambda that references it, where it
    would be evaluated once per array element. Generator output is not inlined.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def array_sum(values: ColumnOrName, data_type: str = "bigint") -> Column:
    """Sum the elements of an array, returning 0 for an empty array."""
    return F.aggregate(
        values, F.lit(0).cast(data_type), lambda total, value: total + value
    )


def split_words(text: ColumnOrName) -> Column:
    """Split text into words, in order. Literal replaces plus a split are twice as fast as matching `WORD_PATTERN`."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def with_class_counts(rows: DataFrame) -> DataFrame:
    """Add `class_counts`: the character count of `text` for each of `CHARACTER_CLASSES`, then the unmatched count.

    Classes are stripped one at a time, so only the first two steps scan more than a small fraction of the text.
    """
    remaining = F.replace("text", F.lit(" "), F.lit(""))
    temp_cols = [f"without_{name}" for name in CHARACTER_CLASSES]
    for temp_col, pattern in zip(temp_cols, CHARACTER_CLASSES.values(), strict=True):
        rows = with_columns_evaluated_once(
            rows, **{temp_col: F.regexp_replace(remaining, f"{pattern}+", "")}
        )
        remaining = F.col(temp_col)
    lengths = [F.length(col_name).cast("bigint") for col_name in ("text", *temp_cols)]
    counts = [before - after for before, after in pairwise(lengths)]
    return with_columns_evaluated_once(
        rows, class_counts=F.array(*counts, lengths[-1])
    ).drop(*temp_cols)


def _class_count(name: str) -> Column:
    return F.get("class_counts", list(CHARACTER_CLASSES).index(name))


def _with_repeat_words(rows: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of `words` covered by an n-gram that occurs more than once.

    N-grams are first sorted as integers, with the hash in the high bits and the position in the low bits. Only those
    with matching hashes, which are rare in prose, are then compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            F.get("words", start + offset if offset else start)
            for offset in range(WINDOW_WORDS)
        ]

    def pack_hash_and_position(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def matches_next_hash(index: Column) -> Column:
        return (
            F.shiftright(
                F.get("by_hash", index).bitwiseXOR(F.get("by_hash", index + 1)), 32
            )
            == 0
        )

    def build_ngram_struct(index: Column) -> Column:
        start = F.get("by_hash", index).bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def is_duplicate(candidate: Column, index: Column) -> Column:
        return candidate["text"].isin(
            F.get("by_text", index - 1)["text"], F.get("by_text", index + 1)["text"]
        )

    def count_newly_covered_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get("starts", index - 1), F.lit(WINDOW_WORDS))

    last_start = F.size("words") - WINDOW_WORDS
    temp_cols = {
        "places": F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
            F.array()
        ),
        "hashed": F.transform("places", pack_hash_and_position),
        "by_hash": F.sort_array("hashed"),
        "pairs": F.filter("places", matches_next_hash),
        "suspects": F.transform(
            F.array_union("pairs", F.transform("pairs", lambda index: index + 1)),
            build_ngram_struct,
        ),
        "by_text": F.sort_array("suspects"),
        "starts": F.sort_array(F.filter("by_text", is_duplicate)["start"]),
    }
    for name, expr in temp_cols.items():
        rows = with_columns_evaluated_once(rows, **{name: expr})
    return with_columns_evaluated_once(
        rows, n_repeat_words=array_sum(F.transform("starts", count_newly_covered_words))
    ).drop(*temp_cols)


def with_text_statistics(rows: DataFrame) -> DataFrame:
    """Add `words`, `class_counts` and the following counts for a non-null `text` column:

    - `n_words` and `word_chars`: the number of words and their total length in code points;
    - `n_symbols`: characters that match `SYMBOL_PATTERN`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    rows = with_columns_evaluated_once(with_class_counts(rows), lines=lines)
    rows = with_columns_evaluated_once(
        rows,
        words=split_words("text"),
        word_chars=F.length("text") - _class_count("space"),
        n_symbols=_class_count("symbol"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast(
            "bigint"
        ),
    )
    return _with_repeat_words(
        rows.drop("lines").withColumn("n_words", F.size("words").cast("bigint"))
    )
