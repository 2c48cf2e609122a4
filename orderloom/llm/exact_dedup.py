"""Exact deduplication by tree-merging sorted runs of digests, using only DataFrame functions.

Rows are hash-partitioned into lanes, and each lane sorts its digests into a run. Each round of a
binomial tree merges the runs of lanes whose numbers differ only in the lowest digit, keeping one
entry per text. A text therefore takes one entry per run, however many duplicates it has. Runs are
range-partitioned by digest, with a separate tree per range, so the last merge is as parallel as
the first and run size does not grow with the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    flatten,
    floor,
    get,
    inline,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
    zip_with,
)

from orderloom.llm.corpus import (
    select_rows_by_key,
    explode_copies,
    compute_num_partitions,
    row_key,
    text_or_empty,
)
from orderloom.plans.expressions import evaluate_once
from orderloom.plans.lineage import stored
from orderloom.plans.skew import HotKeys

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# To guard against digest collisions, the length and an independent hash must also match.
_FINGERPRINT_COLUMNS = ("digest", "length", "witness")
_RANGE_HEX_DIGITS = 12


def find_exact_duplicates(
    docs: DataFrame, *, fan_in: int = 4, rounds: int = 2, run_length: int = 4096
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the retained row's id), ``group_size``,
    ``kept``, the ``text_sha256`` of the normalised text, and ``row_key``. Each of the ``rounds``
    merges ``fan_in`` runs at a time, and a fully merged run has about ``run_length`` entries.

    Exactly one row per group is kept, even with duplicate ids or rows: one with the smallest id,
    nulls last. Null and empty texts form one group. Texts are hashed in full, regardless of length.
    Other columns are ignored, and empty input produces empty output.
    """
    normalised = regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")
    hashed = docs.select(row_key().alias("row_key"), normalised.alias("text")).select(
        "row_key",
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("length"),
        xxhash64("text").alias("witness"),
    )
    fingerprints = stored(
        hashed.groupBy(*hashed.columns).agg(count("*").alias("copies")), "digests"
    )
    num_distinct, max_copies = fingerprints.agg(
        count("*"), zeroifnull(F.max("copies"))
    ).first()

    runs = _build_leaf_runs(
        fingerprints, fan_in**rounds, compute_num_partitions(num_distinct, run_length)
    )
    for _ in range(rounds):
        parent_lane = floor(col("lane") / fan_in).alias("lane")
        runs = runs.groupBy("range", parent_lane).agg(
            _merged(collect_list("run")).alias("run")
        )
    duplicate_groups = runs.select(inline("run")).where("size > 1")
    duplicate_groups = duplicate_groups.select("fingerprint.*", "keeper", "size")

    joined = HotKeys.of(fingerprints, *_FINGERPRINT_COLUMNS).join(
        fingerprints, duplicate_groups.hint("merge"), _FINGERPRINT_COLUMNS, "left"
    )
    canonical_key = coalesce("keeper", "row_key")
    return explode_copies(joined, hot=max_copies > run_length).select(
        "row_key.doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        ((canonical_key == col("row_key")) & (col("copy") == 0)).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    return select_rows_by_key(docs, find_exact_duplicates(docs).where("kept"))


def _build_leaf_runs(
    fingerprints: DataFrame, num_lanes: int, num_ranges: int
) -> DataFrame:
    """Build a sorted ``run`` of distinct fingerprints for each ``range`` and ``lane``."""
    lane = pmod(xxhash64("row_key"), lit(num_lanes))
    entries = fingerprints.groupBy(lane.alias("lane"), *_FINGERPRINT_COLUMNS).agg(
        F.min("row_key").alias("keeper"), F.sum("copies").alias("size")
    )
    prefix = conv(substring(F.hex("digest"), 1, _RANGE_HEX_DIGITS), 16, 10).cast(
        "bigint"
    )
    digest_range = floor(prefix / (16**_RANGE_HEX_DIGITS / num_ranges))
    entry = struct(struct(*_FINGERPRINT_COLUMNS).alias("fingerprint"), "keeper", "size")
    return entries.groupBy(digest_range.alias("range"), "lane").agg(
        sort_array(collect_list(entry)).alias("run")
    )


def _merged(runs: Column) -> Column:
    """Merge sorted runs, taking the minimum ``keeper`` and total ``size`` for each fingerprint.

    Spark sorts arrays of structs by merging already sorted subsequences, so the sort here only has
    to merge the input runs.
    """

    def deduplicate(entries: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            current, previous = (
                get(entries, i)["fingerprint"] for i in (index, index - 1)
            )
            return ~current.eqNullSafe(previous)

        def merge_group(start: Column, end: Column) -> Column:
            group = F.slice(entries, start + 1, end - start)
            size = aggregate(
                group["size"], lit(0).cast("bigint"), lambda acc, x: acc + x
            )
            return get(entries, start).withField("size", size)

        def merge_groups(bounds: Column) -> Column:
            num_groups = F.size(bounds) - 1
            return zip_with(
                F.slice(bounds, 1, num_groups),
                F.slice(bounds, 2, num_groups),
                merge_group,
            )

        return evaluate_once(
            F.filter(sequence(lit(0), F.size(entries)), is_boundary), merge_groups
        )

    return evaluate_once(sort_array(flatten(runs)), deduplicate)
