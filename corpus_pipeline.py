"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All
but the last return the `documents` schema and drop extra input columns, regardless of their names.
Null ids, languages and sources pass through, long texts are not truncated, and empty input produces
empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from eventpulse.llm import corpus
from eventpulse.llm.corpus import DOCUMENT_COLUMNS
from eventpulse.llm.decontamination import decontaminate
from eventpulse.llm.packing import assemble_sequences, pack_pieces, tokenize_and_split
from eventpulse.llm.pii import detect_and_redact_pii, train_default_model
from eventpulse.llm.quality import fit_reference_profiles, evaluate_quality
from eventpulse.llm.simhash import drop_near_duplicates
from eventpulse.operators.lineage import discard, materialize, temporary_steps
from eventpulse.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts. Duplicate rows are treated identically."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return (
        evaluate_quality(docs, fit_reference_profiles(docs))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest id. Texts with no words form one group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage, since nearby text may leak the answer.

    Null and empty texts are kept. Duplicate rows are treated identically.
    """
    checked_df = decontaminate(
        docs.select(*DOCUMENT_COLUMNS), corpus.benchmark(spark, sf_dir)
    )
    return checked_df.filter(col("n_hit") == 0).select(*DOCUMENT_COLUMNS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and update `n_chars`. Rows without PII are unchanged."""
    pii_df = detect_and_redact_pii(
        docs.select(*DOCUMENT_COLUMNS), train_default_model()
    )
    n_chars = when(size("spans") > 0, length("redacted_text")).otherwise(col("n_chars"))
    redacted_df = pii_df.withColumns({"text": col("redacted_text"), "n_chars": n_chars})
    return redacted_df.select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a sequence.

    All rows are packed, including duplicates. A null or empty text yields only the EOS token id.
    """
    return pack_pieces(tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the packed pieces of the remaining documents.

    Each stage's result is written as Parquet under `spark.checkpoint.dir` and read by the next.
    """
    docs = corpus.documents(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_steps() as keep:
            result = keep(materialize(stage(spark, docs, sf_dir)))
        discard(docs)
        docs = result
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the padded sequences")
    args = parser.parse_args()
    with temporary_steps():
        assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
