"""Cluster pages by visitor intent, such as health advice or leisure.

Text features alone cluster pages by editorial style ("A guide to ..."), and co-visitation alone is
too sparse for low-traffic pages, so the two signals are combined:

1. Embed each page using the TF-IDF weights of the words in its title and descriptions.
2. Represent each page by the *other* pages its visitors read, relative to the average visitor.
3. Pool those vectors across pages that share words, and cluster the result with k-means.

Every step sums vectors over a sparse edge table, so page pairs are never generated.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    getbit,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from staylift.operators.correlation import (
    ChurnTotals,
    churn_moments,
    member_item_counts,
)
from staylift.operators.lookup import lookup_join
from staylift.session import parallel_map, materialize

PROJECTION_DIMENSIONS = 48
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
KEYWORDS_PER_INTENT = 6
KMEANS_RUNS = 4


def cluster_title_intents(
    roster: DataFrame, web_visits: DataFrame, intents: int = 3, seed: int = 42
) -> DataFrame:
    """Return one row per title with its ``intent`` cluster and that cluster's statistics.

    ``intent_keywords`` are the cluster's most distinctive words. ``intent_readers`` counts the
    roster members who visited any of its pages, ``intent_churn_rate`` is their churn rate, and
    ``intent_correlation`` correlates cluster visits with churn over the whole roster. Labels
    are not used for clustering.
    """
    texts = materialize(
        web_visits.filter(col("title").isNotNull())
        .groupBy("title", "description")
        .agg(count("*").alias("visits"))
    )
    titles = texts.groupBy("title").agg(F.sum("visits").alias("visits"))
    tfidf = materialize(_tfidf_weights(texts, titles.count()))
    # Partition by member so that each member's vectors are summed before they are shuffled.
    visits = materialize(
        member_item_counts(web_visits, "title").repartition("member_id")
    )

    text_vectors = _sum_weighted_vectors(
        tfidf.withColumn("vector", _random_projection_signs(col("word"), seed)), "title"
    )
    audiences = _audience_vectors(
        visits, materialize(text_vectors.select("title", "vector"))
    )
    word_vectors = _sum_weighted_vectors(
        lookup_join(tfidf, audiences, ["title"], "inner"), "word"
    )
    pooled_vectors = _sum_weighted_vectors(
        lookup_join(tfidf, word_vectors, ["word"], "inner"), "title"
    )
    clusters = materialize(
        _cluster_titles(titles.join(pooled_vectors, "title", "left"), intents, seed)
    )

    intent_visits = (
        lookup_join(visits, clusters, ["title"])
        .groupBy("member_id", "intent")
        .agg(F.sum("x").alias("x"))
    )
    churn_stats = churn_moments(intent_visits, roster, "intent").select(
        "intent",
        col("members").alias("intent_readers"),
        (col("churners") / col("members")).alias("intent_churn_rate"),
        ChurnTotals.of(roster).correlation().alias("intent_correlation"),
    )
    intent_stats = _extract_keywords(tfidf.join(clusters, "title")).join(
        churn_stats, "intent", "full"
    )
    enriched = lookup_join(clusters, intent_stats, ["intent"]).fillna(
        {"intent_readers": 0}
    )
    return enriched.select("title", "visits", *intent_stats.columns)


def _tfidf_weights(texts: DataFrame, n_titles: int) -> DataFrame:
    """Compute L2-normalised TF-IDF weights per title, weighting each description by its visit count."""
    text = lower(concat_ws(" ", "title", "description"))
    words = array_distinct(regexp_extract_all(text, lit(WORD_PATTERN), 0))
    term_freqs = (
        texts.select("title", explode(words).alias("word"), "visits")
        .groupBy("title", "word")
        .agg(F.sum("visits").alias("uses"))
    )
    idf = term_freqs.groupBy("word").agg(
        log((n_titles + 1) / count("*")).alias("rarity")
    )
    weight = col("uses") * col("rarity")
    l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("title")))
    return lookup_join(term_freqs, idf, ["word"]).select(
        "title", "word", (weight / l2_norm).alias("weight")
    )


def _random_projection_signs(word: Column, seed: int) -> Column:
    """Derive a word's +1/-1 random projection vector from the bits of its hash."""
    bits = xxhash64(word, lit(seed))
    return transform(
        sequence(lit(0), lit(PROJECTION_DIMENSIONS - 1)),
        lambda bit: 2.0 * getbit(bits, bit) - 1,
    )


def _sum_weighted_vectors(edges: DataFrame, *keys: str) -> DataFrame:
    """Compute the weighted vector sum, total weight and edge count per key."""
    # Element-wise sums use codegen hash aggregation, unlike an aggregate over whole vectors.
    elements = ", ".join(
        f"sum(weight * vector[{index}])" for index in range(PROJECTION_DIMENSIONS)
    )
    return edges.groupBy(*keys).agg(
        expr(f"array({elements})").alias("vector"),
        F.sum("weight").alias("total_weight"),
        count("*").alias("edges"),
    )


def _audience_vectors(visits: DataFrame, page_vectors: DataFrame) -> DataFrame:
    """Compute each title's observed minus expected co-visitation vector.

    Each visitor contributes the mean vector of their other pages, so a shared account that visits
    everything counts as one member. A page's own vector is subtracted from every sum (leave-one-out).
    """
    member_vectors = _sum_weighted_vectors(
        lookup_join(visits, page_vectors, ["title"], "inner").withColumn(
            "weight", lit(1.0)
        ),
        "member_id",
    )
    n_other_pages = col("edges") - 1
    contributions = member_vectors.filter(n_other_pages > 0).select(
        "member_id", "vector", (1 / n_other_pages).alias("weight")
    )
    covisit_sums = _sum_weighted_vectors(
        visits.join(contributions, "member_id"), "title"
    ).toDF("title", "voted", "own_share", "voters")
    title_stats = materialize(covisit_sums.join(page_vectors, "title"))

    overall = _sum_weighted_vectors(
        title_stats.withColumn("weight", col("voters"))
    ).first()
    overall_vector = lit(overall.vector).cast("array<double>")
    expected_share = coalesce(
        try_divide("voters", lit(overall.total_weight) - col("voters")), lit(0.0)
    )

    def compute_residual(component: Column, index: Column) -> Column:
        observed = col("voted")[index] - col("own_share") * component
        expected = expected_share * (overall_vector[index] - col("voters") * component)
        return observed - expected

    return title_stats.select(
        "title", transform("vector", compute_residual).alias("vector")
    )


def _cluster_titles(titles: DataFrame, intents: int, seed: int) -> DataFrame:
    """Cluster normalised vectors, keeping the lowest-cost k-means run. Missing vectors default to zero."""
    vector = array_to_vector(
        coalesce("vector", array_repeat(lit(0.0), PROJECTION_DIMENSIONS))
    )
    raw = titles.select(
        "title", "visits", vector.alias("raw"), log1p("visits").alias("weight")
    )
    points = materialize(
        Normalizer(inputCol="raw", outputCol="features")
        .transform(raw)
        .sortWithinPartitions("title")
    )
    intents = min(intents, points.select(xxhash64("features")).distinct().count())
    if intents < 2:
        return points.select("title", "visits", lit(0).alias("intent"))

    def fit(run_index: int) -> KMeansModel:
        return KMeans(
            k=intents, seed=seed + run_index, weightCol="weight", predictionCol="intent"
        ).fit(points)

    best_model = min(
        parallel_map(titles.sparkSession, fit, range(KMEANS_RUNS)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(points).select("title", "visits", "intent")


def _extract_keywords(tfidf: DataFrame) -> DataFrame:
    """Return each intent's top keywords, favouring words that are frequent in it and rare in other intents."""
    mass = col("mass")
    score = mass * (mass / F.sum(mass).over(Window.partitionBy("word"))) ** 4
    rank = row_number().over(
        Window.partitionBy("intent").orderBy(desc("telling"), "word")
    )
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        tfidf.groupBy("intent", "word")
        .agg(F.sum(col("weight") * col("visits")).alias("mass"))
        .withColumn("telling", score)
        .withColumn("place", rank)
        .filter(col("place") <= KEYWORDS_PER_INTENT)
        .groupBy("intent")
        .agg(concat_ws(", ", ranked_words).alias("intent_keywords"))
    )
