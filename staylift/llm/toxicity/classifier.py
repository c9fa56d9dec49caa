"""Training and scoring for a linear toxicity classifier fitted on the label model's probabilistic labels."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from staylift.functions.vectors import sparse_vector
from staylift.llm.support.arrays import list_offsets, offsets_to_run_ids
from staylift.llm.support.documents import select_id_and_text, text_or_empty
from staylift.llm.support.scratch import Store, scratch_tables
from staylift.llm.support.tasks import map_batches, prepare_workers, split_batches
from staylift.llm.toxicity.label_model import LabelModel, fit_label_model, sigmoid
from staylift.llm.toxicity.mining import mine_terms
from staylift.llm.toxicity.voters import LEXICONS, PATTERNS, Voters

LABELS_PER_CLASS = 20_000
MAX_LABELING_FUNCTIONS = 20
THRESHOLD = 0.5
WEIGHT_PENALTY = 0.3

_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression over the features from ``voters``, with the label model that supplied its training labels."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if the score is at least 0.5) for each row.

        The score depends only on the full text, so duplicate and repeated texts get the same score. Null or
        empty text is scored as having no features. Null ids pass through, other columns are ignored, and empty
        input returns no rows.
        """
        scored_df = select_id_and_text(docs).select(
            "doc_id", self._probability(docs.sparkSession).alias("score")
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= THRESHOLD).cast("int")
        )

    def without_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic, preserving all columns."""
        return docs.filter(self._probability(docs.sparkSession) < THRESHOLD)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = self.voters.features(texts)
        active_weights = self.weights[features.flatten().to_numpy()]
        return sigmoid(
            self.intercept
            + np.bincount(
                offsets_to_run_ids(list_offsets(features)),
                active_weights,
                minlength=len(texts),
            )
        )

    def _probability(self, spark: SparkSession) -> Column:
        def predict_proba(texts: pa.Array) -> pa.Array:
            scores = [
                self.probabilities(batch["text"])
                for batch in split_batches([pa.record_batch({"text": texts})])
            ]
            return pa.array(np.concatenate([[], *scores]))

        prepare_workers(spark)
        return arrow_udf(predict_proba, "double")(text_or_empty())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    labels_per_class: int = LABELS_PER_CLASS,
) -> ToxicityModel:
    """Train a classifier on ``docs``, using ``labels`` (``doc_id``, ``toxic``) for a possibly empty subset of them.

    Up to ``labels_per_class`` labeled rows are sampled per class. They anchor the label model and are used to mine
    additional lexicons, up to ``MAX_LABELING_FUNCTIONS`` labeling functions in total. Votes are counted over all
    documents, and the classifier is trained on every document's probabilistic label.

    Labels other than 0 and 1, or with a null id, are ignored. Conflicting labels resolve to toxic. Without labels,
    only the supplied labeling functions are used. Without documents, every text is scored at the class prior.
    """
    max_mined_lexicons = MAX_LABELING_FUNCTIONS - len(lexicons) - len(patterns) - 1
    if max_mined_lexicons < 1:
        raise ValueError(
            f"give fewer than {MAX_LABELING_FUNCTIONS - 1} voters, so that the table of vote patterns stays small"
        )
    with scratch_tables(docs.sparkSession, "toxicity") as store:
        sampled_labels = store(_sample_labels(labels, labels_per_class, store))
        texts_df = select_id_and_text(docs).join(
            broadcast(sampled_labels), "doc_id", "left"
        )
        mined = mine_terms(
            store(
                texts_df.filter(col("toxic").isNotNull())
                .select("text", "toxic")
                .distinct()
            )
        )
        mined_lexicons = {
            f"mined_{i}": list(tier)
            for i, tier in enumerate(np.array_split(mined.chosen, max_mined_lexicons))
            if len(tier)
        }
        labeling_functions = Voters(
            {**lexicons, **mined_lexicons}, patterns, mined.candidates
        )

        def extract_features(batch: pa.RecordBatch) -> dict:
            return {
                "features": labeling_functions.features(batch["text"]),
                "toxic": batch["toxic"],
                "share": batch["share"],
            }

        examples = map_batches(
            texts_df,
            extract_features,
            "features array<int>, toxic boolean, share double",
        )
        examples = store(examples.groupBy("features", "toxic", "share").count())
        label_model = _fit_on_votes(examples, len(labeling_functions.names))
        return ToxicityModel(
            labeling_functions,
            label_model,
            *_fit_logistic_regression(examples, labeling_functions, label_model),
        )


def _sample_labels(labels: DataFrame, max_per_class: int, store: Store) -> DataFrame:
    """Return a stratified sample with ``doc_id``, ``toxic`` and ``share``, the sampling fraction of the row's class."""
    valid_df = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    deduplicated_df = store(
        valid_df.groupBy("doc_id").agg(
            F.max(col("toxic").cast("boolean")).alias("toxic")
        )
    )
    class_counts = dict(deduplicated_df.groupBy("toxic").count().collect())
    clean_df, toxic_df = (
        deduplicated_df.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        .withColumn("share", lit(min(1.0, max_per_class / class_counts.get(label, 1))))
        for label in (False, True)
    )
    return clean_df.union(toxic_df)


def _compute_votes(features: pa.ListArray, num_lfs: int) -> np.ndarray:
    doc_idx = offsets_to_run_ids(list_offsets(features))
    feature_idx = features.flatten().to_numpy()
    votes = np.zeros((len(features), num_lfs), bool)
    votes[doc_idx[feature_idx < num_lfs], feature_idx[feature_idx < num_lfs]] = True
    return votes


def _fit_on_votes(examples: DataFrame, num_lfs: int) -> LabelModel:
    """Fit the label model on vote pattern counts, collecting at most ``2 ** MAX_LABELING_FUNCTIONS`` rows to the driver."""
    weighted_count = col("count") / col("share")
    patterns_df = examples.groupBy(
        F.filter("features", lambda feature: feature < num_lfs).alias("firing")
    ).agg(
        F.sum(when(~col("toxic"), weighted_count)).alias("clean"),
        F.sum(when(col("toxic"), weighted_count)).alias("toxic"),
        F.sum(when(col("toxic").isNull(), col("count"))).alias("unlabelled"),
    )
    counts = patterns_df.fillna(0).orderBy("firing").toArrow()
    labeled_counts = np.stack([counts["clean"].to_numpy(), counts["toxic"].to_numpy()])
    return fit_label_model(
        _compute_votes(counts["firing"].combine_chunks(), num_lfs),
        labeled_counts,
        counts["unlabelled"].to_numpy(),
    )


def _fit_logistic_regression(
    examples: DataFrame, labeling_functions: Voters, label_model: LabelModel
) -> tuple[np.ndarray, float]:
    """Minimize the expected log loss by emitting each example once per class, weighted by its posterior probability."""
    num_features = len(labeling_functions.feature_names)
    num_lfs = len(labeling_functions.names)
    num_examples, num_docs = examples.agg(count("*"), F.sum("count")).first()
    if num_examples < 2:
        return np.zeros(num_features), math.log(
            label_model.toxic_share / (1 - label_model.toxic_share)
        )

    def build_weighted_examples(batch: pa.RecordBatch) -> dict:
        labels = batch["toxic"].cast(pa.float64()).to_numpy(zero_copy_only=False)
        toxic_prob = np.where(
            np.isnan(labels),
            label_model.posterior(_compute_votes(batch["features"], num_lfs)),
            labels,
        )
        return {
            "features": pa.concat_arrays([batch["features"]] * 2),
            "label": np.repeat([0.0, 1.0], len(batch)),
            "weight": (
                batch["count"].to_numpy() * np.stack([1 - toxic_prob, toxic_prob])
            ).ravel(),
        }

    entries = transform(
        "features",
        lambda feature: struct(feature.alias("index"), lit(1.0).alias("value")),
    )
    repartitioned_df = examples.repartition(
        math.ceil(num_examples / _EXAMPLES_PER_TASK)
    )
    weighted_df = map_batches(
        repartitioned_df,
        build_weighted_examples,
        "features array<int>, label double, weight double",
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=WEIGHT_PENALTY / num_docs, standardization=False
    )
    model = estimator.fit(
        weighted_df.filter(col("weight") > 0).withColumn(
            "features", sparse_vector(num_features, entries)
        )
    )
    return model.coefficients.toArray(), model.intercept
