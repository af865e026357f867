"""Queries that run the corpus operators on a dataset's full tables, with long values hashed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    octet_length,
    regexp_extract_all,
    sha1,
    sha2,
    size,
    transform,
    when,
)

from eventpulse.llm import corpus
from eventpulse.llm.decontamination import decontaminate
from eventpulse.llm.language import identify_language, train_language_model
from eventpulse.llm.licenses import distinct_labels, scan_licenses
from eventpulse.llm.packing import pack_pieces, tokenize_and_split
from eventpulse.llm.pii import detect_and_redact_pii, train_default_model
from eventpulse.llm.pii_candidates import BASE_KINDS
from eventpulse.llm.quality import fit_reference_profiles, evaluate_quality
from eventpulse.llm.sharding import (
    assign_shards,
    build_balanced_tree,
    compute_shard_number,
)
from eventpulse.llm.simhash import find_near_duplicate_groups
from eventpulse.llm.substrings import remove_repeated_passages
from eventpulse.llm.warc import read_archives, resolve_revisits, write_archives
from eventpulse.llm.words import WHITESPACE_TOKEN_PATTERN
from eventpulse.operators.lineage import materialize, new_work_folder

# Storage overhead per document in bytes, in addition to its text.
_RECORD_OVERHEAD = 8


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling out to `shards + 1`."""
    payload = coalesce("text", lit("")).cast("binary")
    doc_metadata = corpus.documents(spark, data_dir).select(
        "doc_id",
        (octet_length(payload).cast("bigint") + _RECORD_OVERHEAD).alias("size"),
        crc32(payload).alias("text_crc32"),
        lit("key").alias("law"),
    )
    # The sort that assigns slots reads its input twice, so materialize sizes and checksums first.
    assignments = assign_shards(materialize(doc_metadata), build_balanced_tree(shards))
    return assignments.withColumn(
        "grown_shard", compute_shard_number("doc_id", build_balanced_tree(shards + 1))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark items, in runs of at least ten words."""
    contamination = decontaminate(
        _read_texts(spark, data_dir), corpus.benchmark(spark, data_dir), window=10
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in an earlier document."""
    deduped_text = array_join(
        regexp_extract_all("clean_text", lit(WHITESPACE_TOKEN_PATTERN), 0), " "
    )
    return remove_repeated_passages(_read_texts(spark, data_dir), window=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(deduped_text, lit("")), 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 2.
    """
    groups = find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    fingerprint_hex = format_string("%016x", "fingerprint")
    return groups.select(
        "document.doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses named in each document, with mention positions for the four most common."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size("mentions").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        array_join(distinct_labels(col("mentions")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts of those identified by format alone."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return _array_size(
            F.filter(base_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda span: span["base"])
    return detect_and_redact_pii(
        _read_texts(spark, data_dir), train_default_model()
    ).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = train_language_model(corpus.documents(spark, data_dir).filter(~held_out))
    return identify_language(_read_texts(spark, data_dir), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    pieces = tokenize_and_split(corpus.documents(spark, data_dir)).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(pieces)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = corpus.documents(spark, data_dir).select("doc_id", "text", "lang")
    return evaluate_quality(docs, fit_reference_profiles(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarize each page's record."""
    archive_dir = output or new_work_folder(spark, "archives")
    write_archives(corpus.pages(spark, data_dir), archive_dir, min_revisit_bytes=1_000)
    records = read_archives(spark, archive_dir).select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    return resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.documents(spark, data_dir).select("doc_id", "text")


def _array_size(values: Column | str) -> Column:
    return size(values).cast("bigint")
