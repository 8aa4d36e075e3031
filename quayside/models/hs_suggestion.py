"""Suggest HS codes from the names and groups of materials that already have one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import empty_to_null, null_to_empty
from quayside.scaling.joins import lookup_join
from quayside.scaling.ranking import top_groups

# Materials whose code ends in one of these digits are held out from training.
_HELD_OUT_SUFFIXES = ("0", "5")

# Pseudocount of negative examples added to every term, so a single chance match does not look reliable.
_SMOOTHING_COUNT = 2

# Votes are weighted by reliability raised to this power, so one predictive term outweighs many weak ones.
_VOTE_EXPONENT = 4


def _extract_terms() -> Column:
    """Return the distinct case-folded terms: the product group and the name's unigrams and bigrams."""
    name, group = (
        F.lower(F.upper(null_to_empty(column)))
        for column in ("product", "product_group")
    )
    words = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}]+"), 0)
    bigrams = F.regexp_extract_all(
        F.array_join(words, " "), F.lit(r"(?<!\S)(?=(\S+ \S+))"), 1
    )
    return F.array_distinct(
        F.concat(F.array(F.concat(F.lit("group:"), group)), words, bigrams)
    )


def _top_hs_code(weight_column: str) -> Column:
    return F.min_by("hs_code", F.struct(-F.col(weight_column), "hs_code"))


def suggest_hs_codes(product_master: DataFrame) -> DataFrame:
    """Suggest an HS code for every material, with a confidence between 0 and 1.

    Each term votes for the code it co-occurs with most often among ``train`` materials. Because a term
    votes for only one code, the cost scales with name length rather than the number of codes. A material
    with no known term falls back to the most frequent code with confidence 0.
    """
    hs_code = empty_to_null("commodity_code_hs")
    split = (
        F.when(hs_code.isNull(), "uncoded")
        .when(F.right("material_code", F.lit(1)).isin(*_HELD_OUT_SUFFIXES), "test")
        .otherwise("train")
    )
    materials = product_master.withColumns({"split": split, "hs_code": hs_code})
    is_train = F.col("split") == "train"
    terms = materials.withColumn("term", F.explode(_extract_terms()))
    term_rules = (
        terms.where(is_train)
        .groupBy("term", "hs_code")
        .count()
        .groupBy("term")
        .agg(
            _top_hs_code("count").alias("hs_code"),
            (F.max("count") / (F.sum("count") + _SMOOTHING_COUNT)).alias("reliability"),
        )
    )
    # Use integer weights so that ties do not depend on floating-point summation order.
    vote_weight = F.ceil(F.pow("reliability", _VOTE_EXPONENT) * 1e9)
    suggestions = (
        lookup_join(
            terms.select("material_code", "term"), term_rules, ["term"], "inner"
        )
        .groupBy("material_code", "hs_code")
        .agg(F.sum(vote_weight).alias("votes"))
        .groupBy("material_code")
        .agg(
            _top_hs_code("votes").alias("winner"),
            (F.max("votes") / F.sum("votes")).alias("share"),
        )
    )
    most_frequent_code = top_groups(
        materials.where(is_train).groupBy("hs_code").count(), 1
    ).select("hs_code")
    return materials.join(suggestions, "material_code", "left").select(
        "material_code",
        "split",
        "hs_code",
        F.coalesce("winner", most_frequent_code.scalar()).alias("suggested_code"),
        F.coalesce("share", F.lit(0.0)).alias("confidence"),
    )
