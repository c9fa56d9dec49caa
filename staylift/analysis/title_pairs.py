"""Co-visitation correlation between pairs of page titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staylift.operators.correlation import (
    member_item_counts,
    pearson,
    scaled_covariance,
    to_wide_integer,
)
from staylift.operators.gram import TILE_WIDTH, column_products
from staylift.operators.lookup import lookup_join, dictionary_encode
from staylift.operators.ordering import with_rank
from staylift.session import materialize, unmerged_partitions


def title_pair_correlation(
    roster: DataFrame, web_visits: DataFrame, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Compute the Pearson correlation of visit counts for each title pair visited by a common roster member.

    Includes all roster members, even those with zero visits. ``title_a`` comes first in code point order.
    """
    n_members, value = roster.count(), col("value")
    encoded, codes = dictionary_encode(web_visits.select("member_id", "title"), "title")
    # Encoded rows compress so well that coalescing partitions by shuffle size would put too many rows in each task.
    with unmerged_partitions(roster.sparkSession):
        counts = materialize(
            member_item_counts(encoded, "code", "value").join(
                roster.select("member_id"), "member_id"
            )
        )
    sums = counts.groupBy("code").agg(
        F.sum(value).alias("visits"),
        F.sum(to_wide_integer(value) * value).alias("squares"),
    )
    variance = scaled_covariance(
        n_members, col("visits"), col("visits"), col("squares")
    )
    # Index only titles visited by roster members, so that unused titles do not widen the matrix.
    titles = with_rank(sums.join(codes, "code"), ["title"]).select(
        (col("rank") - 1).alias("index"),
        "code",
        "title",
        "visits",
        variance.alias("variance"),
    )

    entries = lookup_join(counts, titles.select("code", "index"), ["code"], "inner")
    pairs = column_products(entries, "member_id", titles.count(), tile_width)
    for side in "ab":
        pairs = pairs.join(
            titles.toDF(*(f"{name}_{side}" for name in titles.columns)), f"index_{side}"
        )
    covariance = scaled_covariance(
        n_members, col("visits_a"), col("visits_b"), col("product")
    )
    correlation = pearson(covariance, col("variance_a"), col("variance_b"))
    return pairs.select(
        "title_a",
        "title_b",
        col("shared").alias("shared_members"),
        correlation.alias("correlation"),
    )
