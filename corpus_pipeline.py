"""From raw documents to training sequences: filter, deduplicate, redact and pack.

    spark-submit corpus_pipeline.py DATA_DIR TARGET

Each stage consumes the previous stage's output. Results are written to Parquet and read back, so
losing an executor only recomputes part of one stage, and every stage can be inspected afterwards.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.corpus import read_corpus_table
from orderloom.llm.exact_dedup import drop_exact_duplicates
from orderloom.llm.near_dedup import drop_near_duplicates
from orderloom.llm.pii.detector import PiiDetector
from orderloom.llm.pii.examples import generate_annotated_examples
from orderloom.llm.quality import drop_low_quality
from orderloom.llm.queries import (
    document_site,
    quality_classifier,
    pack_training_documents,
)
from orderloom.plans.lineage import new_scratch_dir
from orderloom.plans.parallelism import repartition_if_needed
from orderloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return drop_low_quality(docs, quality_classifier(spark, sf_dir), *document_site())


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring whitespace differences and keeping the first document."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with entity type tags."""
    return PiiDetector.fit(generate_annotated_examples(spark)).redact(
        repartition_if_needed(docs)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids."""
    return pack_training_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``; each writes a new directory under ``target``.

    Every stage except the last preserves its input columns. See the operators for how nulls, ties
    and duplicate rows are handled. Empty input produces empty output.
    """
    target = target or new_scratch_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{target}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{target}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="the folder for the results of the stages")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.target)
