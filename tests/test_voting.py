"""Tests for label voting on skewed data, where one contributor is linked to every item."""

import random
from collections import Counter
from decimal import Decimal

from propgraph.learning import voting
from propgraph.operators.frames import create_local_df
from propgraph.operators.ordering import greatest_per_key


def test_contributor_with_every_label_is_fully_counted_without_row_explosion(
    spark, monkeypatch
):
    rng = random.Random(5)
    target_ids = range(1000, 1200)
    labels = {item: f"genre {rng.randrange(150)}" for item in range(400)}
    items_by_person = {
        0: [*labels],
        **{
            person: rng.sample(range(400), rng.randint(1, 4)) for person in range(1, 60)
        },
    }
    crews = {item: [0, *rng.sample(range(1, 60), item % 4)] for item in target_ids}
    links = [
        (item, person) for person, items in items_by_person.items() for item in items
    ]
    links += [(item, person) for item, crew in crews.items() for person in crew]

    def compute_expected_label(item):
        votes = Counter()
        for person in crews[item]:
            for label, n_items in Counter(
                labels[train_item] for train_item in items_by_person[person]
            ).items():
                votes[label] += round(
                    Decimal(n_items) / (len(items_by_person[person]) + 2), 12
                )
        return max(votes, key=lambda label: (votes[label], label))

    row_counts = []

    def greatest_per_key_spy(df, *keys):
        row_counts.append(df.count())
        return greatest_per_key(df, *keys)

    monkeypatch.setattr(voting, "greatest_per_key", greatest_per_key_spy)
    predictions_df = voting.predict_labels_by_vote(
        create_local_df(spark, zip(target_ids), "item_id bigint"),
        create_local_df(spark, links, "item_id bigint, contributor bigint"),
        create_local_df(spark, labels.items(), "item_id bigint, label string"),
    )
    assert dict(predictions_df.collect()) == {
        item: compute_expected_label(item) for item in target_ids
    }
    assert max(row_counts) <= 10 * len(target_ids)
