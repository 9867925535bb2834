"""Filter, deduplicate and pack raw documents into token sequences for training.

Each stage takes the previous stage's output and the input table directory. Edge cases are handled by each stage's
operator: null text is treated as empty, text is never truncated, the four filters pass other columns through unchanged
regardless of their names or null values, and empty input produces empty output.
"""

import argparse
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from platewise.errors import PlatewiseError
from platewise.llm import divergence, exact_dedup, importance, jaccard_join, packing
from platewise.llm.queries import PACKING_TOKENIZER, table
from platewise.llm.tokenizing import resolve_tokenizer_path
from platewise.session import build_session, new_scratch_path
from platewise.sources import files


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or atypical for their language. Empty text counts as short."""
    return divergence.drop_rejected(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled good. Keep all if none has that label."""
    return importance.drop_unsampled(docs, table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. This also removes fully duplicated rows."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows' token ids into training sequences, each with its `doc_ids`. Empty text yields one EOS token."""
    sequences = packing.pack_sequences(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return sequences.withColumn("doc_ids", sequences["pieces"]["doc_id"])


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("packing", pack),
]


def _validate_results_dir(spark: SparkSession, results: str, sf_dir: str) -> None:
    """Record or verify the input path for `results`, so that a different corpus cannot resume from its outputs."""
    marker_path = f"{results}/source.txt"
    source = files.qualify_path(spark, sf_dir)
    if (recorded_source := files.read_text(spark, marker_path)) is None:
        files.write_text(spark, marker_path, source)
    elif recorded_source != source:
        raise PlatewiseError(
            f"{results} holds the stages of {recorded_source}. Choose a new folder for {source}."
        )


def run_stages(
    spark: SparkSession, sf_dir: str, results: str
) -> Iterator[tuple[str, str]]:
    """Run the stages on the `documents` table, yielding each stage's name and Parquet path once it is written.

    Rerunning with the same `results` resumes after the last completed stage. Each stage attempt writes to its own
    directory, so nothing is overwritten or renamed, and partial output is never read.
    """
    docs = table(spark, sf_dir, "documents")
    _validate_results_dir(spark, results, sf_dir)
    for name, stage in STAGES:
        attempt_count = len(files.list_names(spark, f"{results}/{name}"))
        path = f"{results}/{name}/attempt-{attempt_count}"
        if not files.exists(spark, f"{path}/_SUCCESS"):
            path = f"{results}/{name}/attempt-{attempt_count + 1}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        yield name, path


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each output as Parquet to the shared scratch directory."""
    *_, (_, sequences_path) = run_stages(
        spark, sf_dir, new_scratch_path(spark, "corpus")
    )
    return spark.read.parquet(sequences_path)


def main() -> None:
    """Run the pipeline from the command line and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "results",
        help="a folder for the results of all stages; give it again to resume",
    )
    options = parser.parse_args()
    spark = build_session()
    for name, path in run_stages(spark, options.tables, options.results):
        print(
            f"{name}: {spark.read.parquet(path).count():,} rows in {path}", flush=True
        )


if __name__ == "__main__":
    main()
