"""Parse addresses that the comma-based rules split incorrectly or fail to split.

Well-formed addresses provide labelled training data. Each word is scored against the five fields
using its features: the word itself, its letter and digit pattern, and its neighbours. Fields always
appear in the same order, and the Viterbi algorithm finds the best field boundaries. Commas are
ignored, so missing or extra ones do not affect the result.
"""

from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from orderloom.functions.addresses import (
    THREE_PART,
    parse_address_fields,
    classify_address,
)
from orderloom.functions.structs import make_struct
from orderloom.functions.text import words
from orderloom.plans.expressions import with_column_once
from orderloom.plans.lineage import checkpoint
from orderloom.plans.skew import HotKeys
from orderloom.schemas import ADDRESS_FIELDS
from orderloom.sources.tables import read_table

# Additive smoothing: the pseudocount for every (field, feature) pair.
SMOOTHING = 0.2
# Scores are log probabilities in integer thousandths, so sums do not depend on summation order.
SCORE_UNIT = 1000
# Penalty for a word that stays in the same field, giving 20:1 odds against an empty field.
SAME_FIELD_PENALTY = 3 * SCORE_UNIT

# A word's pattern has one symbol for each run of uppercase letters, other letters or digits.
_PATTERN_SYMBOLS = {
    r"\p{Lu}{2,}": "U",
    r"\p{Lu}?[\p{L}\p{M}&&\P{Lu}]+": "w",
    r"\d+": "9",
}

_FIELD_INDICES = range(len(ADDRESS_FIELDS))
# Layouts: complete, no zip, no state or zip, nothing after the street, or leading fields missing.
_FIELD_LAYOUTS = (range(5), range(4), range(3), range(2), range(1, 5), range(2, 5))
_PATHS_TYPE = "array<struct<score: bigint, ends: array<int>>>"


def learn_word_features(addresses: DataFrame) -> DataFrame:
    """Fit the model: one row per ``feature``, with a log-probability score for each field.

    ``addresses`` must hold distinct ``order_address`` values. Training uses only those where the
    comma-based rules fill all five fields, augmented with copies that omit fields as customers do.
    """
    sizes = [array_size(col("by_rule")[field]) for field in _FIELD_INDICES]
    is_complete = (col("shape") == THREE_PART) & (least(*sizes) > 0)
    complete = _with_rule_fields(addresses).where(is_complete)

    def mask_fields(layout: range) -> Column:
        return array(
            *(col("by_rule")[i] if i in layout else array() for i in _FIELD_INDICES)
        )

    augmented = complete.select(
        explode(array(*map(mask_fields, _FIELD_LAYOUTS))).alias("by_rule")
    )
    augmented = augmented.withColumn(
        "order_address", array_join(flatten("by_rule"), " ")
    )
    examples = _extract_word_features(_with_words(augmented), "by_rule")
    label = sum((col("at") >= end).cast("int") for end in accumulate(sizes))

    def score_field(field: int) -> Column:
        count = count_if(col("label") == field) + SMOOTHING
        return (
            log(count / (F.count("*") + SMOOTHING * len(_FIELD_INDICES))) * SCORE_UNIT
        ).cast("bigint")

    by_feature = examples.withColumn("label", label).groupBy("feature")
    return by_feature.agg(
        *(score_field(field).alias(name) for field, name in enumerate(ADDRESS_FIELDS))
    )


def parse_addresses(addresses: DataFrame, model: DataFrame) -> DataFrame:
    """Parse distinct addresses into ``order_address`` and five fields. Empty fields are null."""
    # Key words by a numeric address ID to avoid shuffling the full address text.
    address_id = monotonically_increasing_id()
    indexed = checkpoint(_with_words(addresses).withColumn("number", address_id))
    features = _extract_word_features(indexed, "number")
    scores = array(*(coalesce(F.sum(name), lit(0)) for name in ADDRESS_FIELDS))
    field_ends = (
        HotKeys.of(features, "feature")
        .join(features, model, "feature", "left")
        .groupBy("number", "at")
        .agg(scores.alias("scores"))
        .groupBy("number")
        .agg(sort_array(collect_list(struct("at", "scores"))).alias("scored_words"))
        .select("number", _decode_field_ends(col("scored_words.scores")).alias("ends"))
    )
    bounds = pairwise([lit(0), *(col("ends")[field] for field in _FIELD_INDICES)])
    fields = (
        when(
            end > start, array_join(F.slice("words", start + 1, end - start), " ")
        ).alias(name)
        for name, (start, end) in zip(ADDRESS_FIELDS, bounds)
    )
    return indexed.join(field_ends, "number", "left").select("order_address", *fields)


def learned_address_parser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct address in the archive with its shape and predicted fields.

    ``corrected`` is true where the predicted fields' words differ from the rule-based parse.
    """
    archive = read_table(spark, data_dir, "order_archive")
    addresses = checkpoint(archive.select("order_address").dropna().distinct())
    parsed = _with_rule_fields(
        parse_addresses(addresses, learn_word_features(addresses))
    )
    predicted = array(*(words(col(name)) for name in ADDRESS_FIELDS))
    corrected = (predicted != col("by_rule")).alias("corrected")
    return parsed.select("order_address", "shape", *ADDRESS_FIELDS, corrected)


def _with_rule_fields(addresses: DataFrame) -> DataFrame:
    """Add ``shape`` and ``by_rule``, the words that the comma-based rules assign to each field."""
    text = col("order_address")
    classified = addresses.withColumn("shape", classify_address(text))
    parsed = classified.withColumn("by_rule", parse_address_fields(text, col("shape")))
    field_words = array(*(words(col("by_rule")[name]) for name in ADDRESS_FIELDS))
    return with_column_once(parsed, "by_rule", field_words)


def _with_words(addresses: DataFrame) -> DataFrame:
    """Tokenize each address, adding its ``words`` and their ``patterns``."""
    text = pattern_text = col("order_address")
    for regex, symbol in _PATTERN_SYMBOLS.items():
        pattern_text = regexp_replace(pattern_text, regex, symbol)
    return addresses.withColumns(
        {"words": words(text), "patterns": words(pattern_text)}
    )


def _extract_word_features(addresses: DataFrame, passthrough_col: str) -> DataFrame:
    """Return one row per word and ``feature``, with word index ``at`` and ``passthrough_col``."""

    def make_feature(name: str, column: str, *offsets: int) -> Column:
        tokens = (
            coalesce(get(column, col("at") + offset), lit("")) for offset in offsets
        )
        return upper(concat_ws(" ", lit(name), *tokens))

    features = array(
        make_feature("word", "words", 0),
        make_feature("after", "words", -1),
        make_feature("before", "words", 1),
        make_feature("pattern", "patterns", 0, 1),
    )
    exploded = addresses.select("*", posexplode("words").alias("at", "word"))
    return exploded.select(passthrough_col, "at", explode(features).alias("feature"))


def _decode_field_ends(scores: Column) -> Column:
    """Return each field's exclusive end offset, in words, on the highest-scoring Viterbi path.

    The decoder keeps one path per field: the best one whose last word belongs to that field.
    """

    def extend_paths(paths: Column, word_scores: Column) -> Column:
        def append_word(path: Column, field: Column) -> Column:
            ends = transform(
                path["ends"], lambda end, i: end + (i >= field).cast("int")
            )
            return make_struct(score=path["score"] + word_scores[field], ends=ends)

        return transform(paths, append_word)

    def viterbi_step(paths: Column, word_scores: Column) -> Column:
        def select_predecessor(path: Column, field: Column) -> Column:
            same_field = make_struct(
                score=path["score"] - SAME_FIELD_PENALTY, ends=path["ends"]
            )
            return greatest(same_field, array_max(F.slice(paths, 1, field)))

        return extend_paths(transform(paths, select_predecessor), word_scores)

    empty = make_struct(score=lit(0), ends=array_repeat(lit(0), len(_FIELD_INDICES)))
    initial = extend_paths(array_repeat(empty, len(_FIELD_INDICES)), scores[0]).cast(
        _PATHS_TYPE
    )
    remaining = F.slice(scores, 2, array_size(scores))
    return aggregate(
        remaining, initial, viterbi_step, lambda paths: array_max(paths)["ends"]
    )
