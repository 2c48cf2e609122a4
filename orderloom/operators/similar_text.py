"""Exact similarity join for texts within an edit distance of two, in groups of any size.

Large groups use blocking: only texts that share a signature are compared. The shorter text is split
into eight segments, of which two edits leave at least six intact, and each signature hashes the
text with two segments removed. The longer text generates signatures for every offset to which the
edits could have shifted those six. There are no false negatives, and the number of signatures per
text is independent of its length. Oversized buckets are split recursively by applying the same
scheme to the two removed segments.
"""

import json
from collections.abc import Iterable
from functools import reduce
from itertools import combinations, pairwise, product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    from_json,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    struct,
    substr,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from orderloom.operators.overlap import join_within_groups
from orderloom.plans.lineage import checkpoint
from orderloom.plans.skew import HotKeys

MAX_EDITS = 2
NUM_SEGMENTS = 8

# Up to this group size, comparing all pairs is cheaper than generating signatures.
MAX_SMALL_GROUP_SIZE = 64

# Length change caused by each of the two edits, going from the shorter text to the longer one.
_UNEDITED_LENGTH_DELTAS = [(0, 0)]
_EDITED_LENGTH_DELTAS = [
    deltas for deltas in product((-1, 0, 1), repeat=MAX_EDITS) if sum(deltas) >= 0
]

_EDIT_PLACEMENT_SCHEMA = StructType(
    [
        StructField(name, IntegerType())
        for name in ("first", "second", "shift", "growth")
    ]
)


def similar_text_pairs(texts: DataFrame) -> DataFrame:
    """Return similar pairs as ``group``, ``text_a`` < ``text_b`` and their edit ``distance``.

    ``texts`` must contain distinct (``group``, ``text``) rows and is read several times.
    """
    is_canonical_order = struct(F.length("shorter"), "shorter") < struct(
        F.length("longer"), "longer"
    )
    return (
        candidate_pairs(texts)
        .where(is_canonical_order)
        .select(
            "group",
            least("shorter", "longer").alias("text_a"),
            greatest("shorter", "longer").alias("text_b"),
            levenshtein("shorter", "longer", MAX_EDITS).alias("distance"),
        )
        .where("distance > 0")
        .distinct()
    )


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return the text pairs that share a bucket, as ``group``, ``shorter`` and ``longer``.

    The intermediate ``rest`` column holds the part of a text that may still differ within a bucket.
    """
    initial = texts.select(
        struct("group", lit(0).cast("bigint").alias("signature")).alias("bucket"),
        "text",
        col("text").alias("rest"),
        lit(True).alias("divisible"),
    )
    needs_split = (col("crowd") > MAX_SMALL_GROUP_SIZE) & col("divisible")
    shorter, longer, pair_dfs = initial, initial, []
    while True:
        bucket_sizes = checkpoint(
            shorter.groupBy("bucket").agg(count("*").alias("crowd"))
        )
        hot_keys = HotKeys.of(longer, "bucket")
        shorter, longer = (
            checkpoint(hot_keys.join(side, bucket_sizes.hint("merge"), "bucket"))
            for side in (shorter, longer)
        )
        sides = (
            df.where(~needs_split).selectExpr(
                "bucket AS group", "crowd", f"text AS {alias}"
            )
            for df, alias in ((longer, "longer"), (shorter, "shorter"))
        )
        pair_dfs.append(
            join_within_groups(*sides).select("group.group", "shorter", "longer")
        )
        if shorter.where(needs_split).isEmpty():
            return reduce(DataFrame.union, pair_dfs)
        shorter = _with_signatures(shorter.where(needs_split), _UNEDITED_LENGTH_DELTAS)
        longer = _with_signatures(longer.where(needs_split), _EDITED_LENGTH_DELTAS)


def _with_signatures(
    texts: DataFrame, length_deltas: Iterable[tuple[int, int]]
) -> DataFrame:
    """Bucket texts by each signature of ``rest``; the removed segments become the new ``rest``."""
    first, second, shift, growth = map(col, _EDIT_PLACEMENT_SCHEMA.names)
    length = F.length("rest") - growth

    def get_offset(segment: Column) -> Column:
        return (length * segment / NUM_SEGMENTS).cast("int")

    def slice_rest(start: Column, end: Column) -> Column:
        return substr("rest", start + 1, end - start)

    bounds = [
        lit(0),
        get_offset(first),
        get_offset(first + 1) + shift,
        get_offset(second) + shift,
    ]
    bounds += [get_offset(second + 1) + growth, F.length("rest")]
    prefix, first_segment, middle, second_segment, suffix = starmap(
        slice_rest, pairwise(bounds)
    )
    signature = xxhash64("bucket", length, first, second, prefix, middle, suffix)
    return texts.select("*", inline(_edit_placements(length_deltas))).select(
        col("bucket").withField("signature", signature).alias("bucket"),
        "text",
        concat(first_segment, second_segment).alias("rest"),
        # Stop at single-character segments: all texts in the bucket are then within two edits.
        (length > NUM_SEGMENTS).alias("divisible"),
    )


def _edit_placements(length_deltas: Iterable[tuple[int, int]]) -> Column:
    """Return an array of all placements of the edits in a ``first`` and a ``second`` segment.

    Text between the two segments is offset by ``shift``, and text after them by ``growth``.
    """
    placements = {
        (
            first,
            second,
            first_delta if second > first + 1 else 0,
            first_delta + second_delta,
        )
        for first, second in combinations(range(NUM_SEGMENTS), MAX_EDITS)
        for first_delta, second_delta in length_deltas
    }
    placements_json = json.dumps(
        [dict(zip(_EDIT_PLACEMENT_SCHEMA.names, row)) for row in sorted(placements)]
    )
    return from_json(lit(placements_json), ArrayType(_EDIT_PLACEMENT_SCHEMA))
