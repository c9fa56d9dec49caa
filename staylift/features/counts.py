"""Raw page title and diagnosis code counts, encoded as one sparse vector per member."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    struct,
)

from staylift.functions.vectors import sparse_vector
from staylift.operators.correlation import member_item_counts
from staylift.operators.lookup import lookup_join
from staylift.operators.ordering import with_rank
from staylift.operators.reshape import union_all
from staylift.sources.tables import Logs

COUNT_VECTOR = "counts"


def term_counts(logs: Logs) -> DataFrame:
    """Count rows (``value``) per member and ``term``. Terms are prefixed so titles and codes cannot collide."""
    return union_all(
        member_item_counts(log_df, item_col, "value").select(
            "member_id", concat(lit(f"{item_col}:"), item_col).alias("term"), "value"
        )
        for log_df, item_col in ((logs.web_visits, "title"), (logs.claims, "icd_code"))
    )


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from each training ``term`` to its vector ``index``, with no minimum frequency."""

    terms: DataFrame
    size: int

    @classmethod
    def learn(cls, roster_df: DataFrame, counts_df: DataFrame) -> Vocabulary:
        """Build a vocabulary from the roster's distinct terms, indexed in sorted order."""
        distinct_terms_df = (
            counts_df.join(roster_df, "member_id", "left_semi")
            .select("term")
            .distinct()
        )
        terms_df = with_rank(distinct_terms_df, ["term"]).select(
            "term", (col("rank") - 1).cast("int").alias("index")
        )
        return cls(terms_df, terms_df.count())

    def vectorize(self, roster_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        """Add the vector ``counts`` and its number of non-zero entries, ``active_features``.

        Out-of-vocabulary terms are ignored, so the vocabulary size bounds the entries per member.
        Logs may be shared across rosters, so members outside this one are filtered out before ``collect_list``.
        """
        entries_df = (
            lookup_join(counts_df, self.terms, ["term"], "inner")
            .join(roster_df.select("member_id"), "member_id", "left_semi")
            .groupBy("member_id")
            .agg(collect_list(struct("index", "value")).alias("entries"))
        )
        entries = coalesce("entries", array())
        return roster_df.join(entries_df, "member_id", "left").select(
            *roster_df.columns,
            F.size(entries).cast("bigint").alias("active_features"),
            sparse_vector(max(self.size, 1), entries).alias(COUNT_VECTOR),
        )
