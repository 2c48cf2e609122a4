"""Predefined queries that run the corpus operators on the tables in a data directory.

Each returns a compact report with counts and digests in place of texts and token ids, so runs can
be compared without storing their full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from orderloom.llm.boosting import BoostedTrees
from orderloom.llm.bpe import Vocabulary
from orderloom.llm.corpus import read_corpus_table, text_or_empty
from orderloom.llm.exact_dedup import find_exact_duplicates
from orderloom.llm.language_models import PpmModel, WordModel, score_documents
from orderloom.llm.near_dedup import find_near_duplicates
from orderloom.llm.neighbours import PermutationIndex
from orderloom.llm.packing import pack_documents
from orderloom.llm.pii.detector import PiiDetector
from orderloom.llm.pii.examples import generate_annotated_examples
from orderloom.llm.pii.patterns import PII_KINDS, RULES
from orderloom.llm.quality import fit_classifier, score_quality
from orderloom.llm.repeats import remove_duplicate_substrings
from orderloom.llm.sharding import assign_shards, write_shards
from orderloom.plans.expressions import with_column_once
from orderloom.plans.lineage import new_scratch_dir
from orderloom.plans.parallelism import repartition_if_needed

END_OF_DOCUMENT_ID = 1


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and report per-document statistics."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with PPM and word models fitted on a 6/7 training split."""
    docs = read_corpus_table(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    training = docs.where(~held_out)
    baseline = WordModel.fit(training)
    return score_documents(docs, PpmModel.fit(training), baseline).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(baseline.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality probability and whether it passes the filter."""
    docs = read_corpus_table(spark, data_dir)
    scored = score_quality(docs, quality_classifier(spark, data_dir), *document_site())
    return scored.selectExpr(
        "doc_id", "quality AS score", "kept", "evidence", "site_prior"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: high-confidence rule matches and all detected spans."""
    detector = PiiDetector.fit(generate_annotated_examples(spark))
    docs = repartition_if_needed(read_corpus_table(spark, data_dir)).select(
        "doc_id", "text"
    )
    detections = with_column_once(docs, "found", detector.spans(text_or_empty()))
    rule_matches = F.filter("found", lambda span: span["certain"])

    def count_matches(kind: str) -> Column:
        return size(F.filter(rule_matches, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return detections.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in RULES),
        sha2(_format_spans(rule_matches), 256).alias("base_sha256"),
        _format_spans(col("found")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in packed 2,048-token training sequences."""
    return pack_training_documents(read_corpus_table(spark, data_dir)).drop("ids")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with a word-level BPE vocabulary, then decode the token ids."""
    vocabulary = Vocabulary.named("word_bpe_49k.json")
    docs = repartition_if_needed(read_corpus_table(spark, data_dir)).select(
        "doc_id", "text"
    )
    encoded = docs.select(
        "doc_id", vocabulary.round_trip(text_or_empty()).alias("tokens")
    )
    return encoded.select("doc_id", "tokens.*").select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five cosine neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(vectors.where("vec_id % 50 = 0"))


def document_shards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write document shards to the new directory ``target`` and report the shard assignments."""
    sharded = assign_shards(read_corpus_table(spark, data_dir))
    written = write_shards(sharded, target or new_scratch_dir(spark, "shards"))
    return written.select("doc_id", "shard", "depth", "n_bytes", "shard_bytes")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).drop("row_key")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its connected component of near-duplicates."""
    return find_near_duplicates(read_corpus_table(spark, data_dir)).drop("row_key")


def quality_classifier(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Fit a quality classifier on the labelled documents in ``data_dir``."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_classifier(read_corpus_table(spark, data_dir), labels)


def document_site() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as the host and path columns, since documents have no URL."""
    return col("source"), col("lang")


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack documents as byte-level BPE tokens."""
    encode = Vocabulary.named("byte_bpe_50k.json").encode_with_library
    return pack_documents(docs, encode, END_OF_DOCUMENT_ID)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, ordered by kind and then by start."""

    def add_sort_key(span: Column) -> Column:
        label = concat_ws(":", span["kind"], span["start"], span["end"]).alias("label")
        kind_rank = array_position(lit(list(PII_KINDS)), span["kind"])
        return struct(kind_rank, span["start"], span["end"], label)

    return array_join(sort_array(transform(spans, add_sort_key))["label"], ",")
