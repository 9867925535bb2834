"""Reject documents whose characters or common words are distributed unlike those of their language.

Each document's two histograms are compared with its language's reference by Jensen-Shannon distance. Lists of
keywords lack the common words; shouting and markup shift the character classes. Only built-in functions are used.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.columns import ColumnOrName
from platewise.llm.documents import coalesce_to_empty, row_struct
from platewise.llm.text_statistics import (
    CHARACTER_CLASSES,
    array_sum,
    with_columns_evaluated_once,
    with_class_counts,
    with_text_statistics,
    split_words,
)
from platewise.session import materialize_lookup, materialize

# Only words of small or caseless letters can be common words, so that frequent junk does not become one.
_PLAIN_WORD = r"\A[\p{Ll}\p{Lo}\p{M}]+\z"

_REPORT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "char_distance",
    "word_distance",
    "reason",
)


@dataclass(frozen=True)
class QualityRules:
    """The limits of the rules. Distances run from 0 for equal distributions to 1 for disjoint ones."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # The word histogram has a bin for each of a language's commonest words, and one for all others.
    common_words: int = 16
    max_char_distance: float = 0.13
    max_word_distance: float = 0.2
    # A short text strays from any reference by chance. The limits widen by this many deviations of that noise.
    noise_deviations: float = 4.0
    # A histogram of fewer characters or words than these says too little, and is not judged.
    min_judged_chars: int = 150
    min_judged_words: int = 50
    # Nor are the documents of a language with less text than this, which has no reference.
    min_reference_words: int = 2_000


def _normalize_counts(counts: str) -> Column:
    return F.transform(
        counts, lambda count: F.try_divide(count, array_sum(counts, "double"))
    )


def jensen_shannon_distance(first: ColumnOrName, second: ColumnOrName) -> Column:
    """The Jensen-Shannon distance, in base 2, of two distributions given as equally long arrays."""

    def term(own: Column, other: Column) -> Column:
        return F.when(own > 0, own * F.log2(2 * own / (own + other))).otherwise(0.0)

    divergence = (
        array_sum(
            F.zip_with(first, second, lambda p, q: term(p, q) + term(q, p)), "double"
        )
        / 2
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _noise_adjusted_threshold(
    distance: float, bins: Column, draws: Column, rules: QualityRules
) -> Column:
    """`distance` widened by sampling noise: a sample's divergence is about chi-squared over 8 n ln 2."""
    chi_squared = bins - 1 + rules.noise_deviations * F.sqrt(2 * (bins - 1))
    return F.sqrt(distance**2 + F.try_divide(chi_squared, 8 * math.log(2) * draws))


def _get_common_words(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Per language with enough text, its commonest words, joined by commas."""
    words = docs.dropna(subset="lang").select(
        "lang", F.explode(split_words(coalesce_to_empty("text"))).alias("word")
    )
    counts = words.groupBy("lang", "word").count()
    # Blanking the other words, where a filter would be pushed below the count, lets both uses share one shuffle.
    plain = counts.withColumn(
        "count", F.when(F.col("word").rlike(_PLAIN_WORD), F.col("count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    leading = (
        plain.withColumn("rank", rank)
        .filter(F.col("rank") <= rules.common_words)
        .dropna(subset="count")
    )
    common = leading.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("top")
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    enough = common.join(totals, "lang").filter(
        F.col("total") >= rules.min_reference_words
    )
    return materialize_lookup(
        enough.select("lang", F.array_join("top.word", ",").alias("common_words"))
    )


def _with_word_counts(rows: DataFrame) -> DataFrame:
    """Add `word_counts`: how many of the `words` are each of the `common_words`, then how many are none of them."""
    rows = with_columns_evaluated_once(
        rows,
        ranks=F.transform("words", lambda word: F.find_in_set(word, "common_words")),
    )
    rows = with_columns_evaluated_once(rows, hits=F.array_remove("ranks", 0))
    common_ranks = F.sequence(F.lit(1), F.array_size(F.split("common_words", ",")))
    counts = F.transform(
        common_ranks, lambda rank: F.size("hits") - F.size(F.array_remove("hits", rank))
    )
    return with_columns_evaluated_once(
        rows, word_counts=F.array_append(counts, F.size("ranks") - F.size("hits"))
    ).drop("ranks", "hits")


def _aggregate_distributions(
    rows: DataFrame, counts: str, bins: int, average: Callable[[Column], Column]
) -> DataFrame:
    """Per `lang`, as `typical`, the `average` of each bin's share of a document's `total`, scaled to a sum of 1."""
    shares = (F.try_divide(F.get(counts, index), "total") for index in range(bins))
    averages = rows.groupBy("lang").agg(
        F.array_compact(F.array(*map(average, shares))).alias("averages")
    )
    return with_columns_evaluated_once(
        averages, typical=_normalize_counts("averages")
    ).drop("averages")


def _approx_median(share: Column) -> Column:
    """Rounding to parts per thousand bounds the values that the median holds."""
    return F.median(F.rint(1000 * share))


def _build_references(
    vocabularies: DataFrame, profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add to each language's `common_words` the references for the `class_counts` and `word_counts` of `profiles`.

    Every document weighs the same and medians find the centre, so that neither a giant text nor a mass of copies can
    become the reference. The median of a word that short texts often lack is 0, so the word reference is then the
    mean of the documents near that centre.
    """
    by_chars = with_columns_evaluated_once(
        profiles, total=array_sum("class_counts")
    ).filter(F.col("total") >= rules.min_judged_chars)
    classes = _aggregate_distributions(
        by_chars, "class_counts", len(CHARACTER_CLASSES) + 1, _approx_median
    )

    by_words = with_columns_evaluated_once(
        profiles, total=array_sum("word_counts")
    ).filter(F.col("total") >= rules.min_judged_words)
    centres = materialize_lookup(
        _aggregate_distributions(
            by_words, "word_counts", rules.common_words + 1, _approx_median
        )
    )
    limit = _noise_adjusted_threshold(
        rules.max_word_distance, F.size("word_counts"), F.col("total"), rules
    )
    shares = F.transform("word_counts", lambda count: F.try_divide(count, "total"))
    near = by_words.join(centres, "lang").filter(
        jensen_shannon_distance(shares, "typical") <= limit
    )
    words = _aggregate_distributions(near, "word_counts", rules.common_words + 1, F.avg)

    with_words = vocabularies.join(words.toDF("lang", "word_reference"), "lang", "left")
    return with_words.join(classes.toDF("lang", "class_reference"), "lang")


def fit_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Per `lang` with enough text: its `common_words`, joined by commas, `word_reference` and `class_reference`.

    All documents count. Words are counted within each task before the shuffle, and each task passes on only its own
    leaders, so that a language with most of the corpus never meets in one task.
    """
    vocabularies = _get_common_words(docs, rules)
    rows = with_class_counts(
        docs.select("lang", coalesce_to_empty("text")).join(vocabularies, "lang")
    )
    profiles = _with_word_counts(
        with_columns_evaluated_once(rows, words=split_words("text"))
    ).select("lang", "class_counts", "word_counts")
    return _build_references(vocabularies, materialize(profiles), rules)


def _profile_documents(
    docs: DataFrame, carried: Column, references: DataFrame
) -> DataFrame:
    """Per row: `carried`, the columns of its language's reference, its statistics and its two histograms."""
    rows = with_text_statistics(
        docs.select(carried, "lang", coalesce_to_empty("text")).join(
            references, "lang", "left"
        )
    )
    return _with_word_counts(rows).drop("text", "words", "common_words")


def _apply_quality_rules(rows: DataFrame, rules: QualityRules) -> DataFrame:
    n_chars = array_sum("class_counts")
    n_words = F.col("n_words")
    char_distance = jensen_shannon_distance(
        _normalize_counts("class_counts"), "class_reference"
    )
    word_distance = jensen_shannon_distance(
        _normalize_counts("word_counts"), "word_reference"
    )
    rows = with_columns_evaluated_once(
        rows,
        char_distance=F.when(
            F.isnotnull("class_reference") & (n_chars >= rules.min_judged_chars),
            char_distance,
        ),
        word_distance=F.when(
            F.isnotnull("word_reference") & (n_words >= rules.min_judged_words),
            word_distance,
        ),
    )

    too_short = n_words < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    odd_chars = F.col("char_distance") > _noise_adjusted_threshold(
        rules.max_char_distance, F.size("class_counts"), n_chars, rules
    )
    odd_words = F.col("word_distance") > _noise_adjusted_threshold(
        rules.max_word_distance, F.size("word_counts"), n_words, rules
    )
    reason = (
        F.when(too_short, "short")
        .when(repetitive, "repetitive")
        .when(odd_chars, "characters")
    )
    rows = rows.withColumns(
        {
            "base_failed": too_short | repetitive,
            "reason": reason.when(odd_words, "words"),
        }
    )
    return rows.withColumn("kept", F.col("reason").isNull())


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Per row of `docs`, which also need a `lang`: its counts, its two distances and whether it is `kept`.

    The counts are those of `with_text_statistics`. `base_failed` marks texts that are too short, as null ones are,
    or mostly repetition. `reason` names the first rule that rejects the text. A distance is null, and rejects nothing,
    if the text is too short for it or its language is null or has no reference. Words that tie for a place among the
    common ones rank by spelling. Rows are judged one by one, so repeated rows and null ids need no special case.
    Long texts count whole, other columns are ignored, and an empty table gives an empty result.

    `references` may come from `fit_references` over trusted text. By default they are fitted on `docs`.
    """
    if references is None:
        # The documents' own profiles give the references, which saves a pass over the text.
        vocabularies = _get_common_words(docs, rules)
        profiles = materialize(_profile_documents(docs, F.col("doc_id"), vocabularies))
        rows = profiles.join(
            materialize_lookup(_build_references(vocabularies, profiles, rules)),
            "lang",
            "left",
        )
    else:
        rows = _profile_documents(docs, F.col("doc_id"), materialize_lookup(references))
    return _apply_quality_rules(rows, rules).select(*_REPORT_COLUMNS)


def drop_rejected(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """The rows that `judge_documents` keeps, filtered where they are read."""
    known = materialize_lookup(
        fit_references(docs, rules) if references is None else references
    )
    return (
        _apply_quality_rules(_profile_documents(docs, row_struct(), known), rules)
        .filter("kept")
        .select("row.*")
    )
