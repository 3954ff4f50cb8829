"""Toxicity scores on made-up texts: insults, invented insults, and clean ones."""

import random

from encore.llm import toxicity
from tests.llm.rows import TEXTS, documents


def corpus(n):
    chance = random.Random(4)
    plain = [a + b for a in ("tree", "road", "lake", "song", "lamp") for b in ("s", "side", "like", "ing", "ed")]
    rows, labels = [], []
    for i in range(n):
        text = chance.choices(plain, k=chance.choice([5, 40, 200]))
        toxic = i % 5 == 0
        if toxic:  # every second one in an invented language, where all insults begin alike
            for _ in range(3):
                text.insert(chance.randrange(len(text)),
                            chance.choice(["idiot", "moron"]) if i % 2 else "grzb" + chance.choice("aeiou") * 3)
        rows.append((100 + i, " ".join(text)))
        labels.append((100 + i, int(toxic), 1))
    return rows, labels


def test_held_out_accuracy_and_odd_rows(spark):
    rows, labels = corpus(800)
    labels += [(1, None, 0), (None, 1, 0), (3, 1, 0), (100, labels[0][1], 1)]
    marked = spark.createDataFrame(labels, "doc_id bigint, toxic int, text int")
    docs = documents(spark, rows + TEXTS)
    scores = toxicity.toxicity_scores(docs, marked).collect()
    assert len(scores) == len(rows) + len(TEXTS)
    truth = {i: y for i, y, _ in labels[:800]}
    unseen = [r for r in scores if r["held_out"] and r["doc_id"] in truth]
    assert len(unseen) > 100
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in unseen) / len(unseen) > 0.97
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in scores)
    assert not any(r["predicted"] for r in scores if r["doc_id"] not in truth)

    kept = toxicity.drop_toxic(docs, toxicity.train(docs, marked))
    assert kept.schema == docs.schema
    assert sum(truth.get(r["doc_id"], 0) for r in kept.collect()) <= 5
    assert kept.count() >= len(rows) * 0.8 + len(TEXTS) - 5


def test_without_labels_nothing_is_toxic(spark):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert not any(r["predicted"] for r in toxicity.toxicity_scores(documents(spark), none).collect())
    assert toxicity.toxicity_scores(documents(spark, []), none).count() == 0
