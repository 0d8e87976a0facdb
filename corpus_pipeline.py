"""Pipeline that filters and deduplicates raw documents, then packs them into training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. Its result is
materialised as Parquet and read back, so losing an executor never forces more than one stage to be recomputed.
No stage truncates or skips very long texts: each processes the full text, as documented by its operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from barsift.llm import jobs
from barsift.llm.compression_classifier import score_quality
from barsift.llm.quality_rules import apply_quality_rules, fit_profiles
from barsift.llm.simhash import drop_near_duplicates
from barsift.llm.substrings import remove_repeated_passages
from barsift.runtime import new_output_folder, staging
from barsift.sources import files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, or that match no language profile fitted on ``docs``.

    Duplicate rows get the same result. Very long texts are evaluated in full.
    """
    docs = _select_document_columns(docs)
    return (
        apply_quality_rules(docs, fit_profiles(docs))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the compression classifier rates as low quality. Without labels, all texts are kept.

    The classifier is trained on the unfiltered corpus, since most negative examples are already gone from ``docs``.
    Null texts are treated as empty, and every chunk of a very long text contributes to its score.
    """
    model = jobs.train_quality_classifier(spark, sf_dir)
    return (
        score_quality(_select_document_columns(docs), model)
        .filter("predicted = 1")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one row with the smallest id per near-duplicate group.

    Null texts are treated as empty, and all rows with a null id are kept. Very long texts are fingerprinted in full.
    """
    return drop_near_duplicates(
        _select_document_columns(docs), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and update ``n_chars``.

    No rows are dropped and nulls are preserved. Every window of a very long text is checked.
    """
    cleaned_df = remove_repeated_passages(
        _select_document_columns(docs), window_words=50
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's tokens into training sequence segments, with their ids.

    A null or empty text yields a single end token. A very long text spans as many sequences as needed.
    """
    return jobs.pack_and_checksum(_select_document_columns(docs))


STAGES = [
    ("quality_rules", keep_by_rules),
    ("quality_classifier", keep_by_classifier),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Stage outputs are saved under ``out_dir``, by default a new folder in shared storage. Rerunning with the same
    ``out_dir`` resumes after the last completed stage. A stage's staging tables are deleted when it ends.
    """
    out_dir = out_dir or new_output_folder(spark)
    docs = jobs.read(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        stage_dir = f"{out_dir}/{stage_name}"
        if completed_path := files.get_latest_version_path(spark, stage_dir):
            docs = spark.read.parquet(completed_path)
        else:
            with staging(spark):
                docs = files.write_parquet(
                    stage_fn(spark, docs, sf_dir),
                    files.get_next_version_path(spark, stage_dir),
                )
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    """Drop all extra columns and repartition for the available cores. Every stage accepts an empty table."""
    return jobs.repartition_to_cores(docs.select(*DOCUMENT_COLUMNS))
