from __future__ import annotations

import random

import pandas as pd

from staylift.analysis.intents import cluster_title_intents
from staylift.plans.analysis import title_intent_clusters
from tests.support import run_sql, create_input_df

# Synthetic page subjects and title templates.
SUBJECTS = {
    "health": ["sleep", "glucose", "stretching", "fibre"],
    "leisure": ["chess", "cinema", "sailing", "comics"],
}
TITLE_TEMPLATES = [
    "A short practical guide to {}",
    "Ten common reader questions on {}",
    "{} explained step by step",
]


def test_titles_cluster_by_audience_rather_than_template(spark):
    rng = random.Random(4)
    roster, visits, category_by_title = [], [], {}
    for member_id in range(300):
        interest = rng.choice(list(SUBJECTS))
        roster.append(
            (
                member_id,
                None,
                int(rng.random() < (0.5 if interest == "leisure" else 0.1)),
                0,
            )
        )
        for _ in range(6):
            category = interest if rng.random() < 0.85 else rng.choice(list(SUBJECTS))
            subject = rng.choice(SUBJECTS[category])
            title = rng.choice(TITLE_TEMPLATES).format(subject)
            category_by_title[title] = category
            visits.append((member_id, None, title, f"All about {subject}.", None))
    category_by_title["Openings"] = "leisure"
    visits += [
        (None, None, "Openings", "All about chess.", None),
        (1, None, None, None, None),
    ]
    visits += [
        (999, None, title, None, None)
        for title in category_by_title
        if title != "Openings"
    ] * 40

    actual = cluster_title_intents(
        create_input_df(spark, "churn_labels", roster),
        create_input_df(spark, "web_visits", visits),
        intents=2,
    ).toPandas()
    assert sorted(actual.title) == sorted(category_by_title)
    clusters = (
        actual.assign(kind=actual.title.map(category_by_title))
        .drop(columns=["title", "visits"])
        .drop_duplicates()
        .set_index("kind")
    )
    assert sorted(clusters.intent) == [0, 1]
    assert (
        clusters.intent_correlation["leisure"]
        > 0.2
        > -0.2
        > clusters.intent_correlation["health"]
    )
    for category, subjects in SUBJECTS.items():
        assert set(subjects) <= set(clusters.intent_keywords[category].split(", "))


def test_intent_clusters_match_held_out_url_hosts(spark, sample_dir):
    hosts = run_sql(
        sample_dir,
        "SELECT title, mode(split_part(url, '/', 3)) AS host FROM web_visits GROUP BY title",
    ).to_pandas()
    actual = (
        title_intent_clusters(spark, sample_dir).toPandas().merge(hosts, on="title")
    )
    assert pd.crosstab(actual.intent, actual.host).max(axis=1).sum() >= 0.95 * len(
        actual
    )


def test_assigns_intent_to_every_title_with_sparse_data(
    spark, odd_dir, empty_dir, scattered
):
    titles = (
        run_sql(
            odd_dir, "SELECT DISTINCT title FROM web_visits WHERE title IS NOT NULL"
        )
        .to_pandas()
        .title
    )
    actual = title_intent_clusters(spark, odd_dir).toPandas()
    assert sorted(actual.title) == sorted(titles) and actual.intent.notna().all()
    assert title_intent_clusters(spark, empty_dir).isEmpty()
    unrelated_visits = create_input_df(
        spark, "web_visits", [(1, None, "one", None, None), (2, None, "", None, None)]
    )
    assert (
        cluster_title_intents(
            create_input_df(spark, "churn_labels", []), unrelated_visits
        ).count()
        == 2
    )
