"""Toxicity scores by weak supervision: noisy voters, a label model, a linear classifier.

Voters are cheap rules: words from lexicons, word beginnings that mark labelled examples, and
patterns such as shouting.  A generative model estimates how often each voter fires on toxic
and on clean texts and which voters merely echo each other, and turns their votes, with the
human label as one more voter, into a posterior label for each training text.  A linear
classifier over word beginnings learns from these posteriors and scores all texts; it also
covers what no voter names.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import send_few_rows, slices, text_of
from encore.session import scratch_folder

# Insults by language, each list one voter.
LEXICONS = {
    "english": ("clown disgusting dumb fool garbage idiot imbecile loser moron pathetic scum "
                "stupid trash ugly vermin worthless"),
    "german": "abschaum arschloch blöd dumm ekelhaft idiot trottel versager wertlos widerlich",
    "french": "abruti connard crétin débile dégoûtant idiot imbécile minable ordure stupide",
    "spanish": "asqueroso basura despreciable escoria estúpido idiota imbécil inútil patético",
}
PATTERNS = {
    "shouting": r"(?:\b[A-Z]{4,}\b\W+){3}",
    "exclaiming": r"[!?]{3,}",
    "addressed": r"(?i)\b(?:you|you're|du|ihr|tu|vous|eres|sois) (?:are |bist |seid |es |êtes )?"
                 r"(?:an? |ein |une? |una? )?(?:idiot|moron|loser|clown|fool|trottel|crétin)",
}
# Labelled rows that a model is fitted on, at most, per class: a uniform choice by hash.
SAMPLE_PER_CLASS = 6_000
MARKERS = 60
FEATURES = 4_096
# Least log-likelihood ratio of a feature: chance alone reaches it for about one in 2,000.
EVIDENCE = 7.5

_WORDS = re.compile(r"[^\W\d_]{3,}")


def features(text: str) -> set[str]:
    """A text's distinct words and their first four and five letters (marked by a star)."""
    words = set(_WORDS.findall(text.lower()))
    return words | {w[:4] + "*" for w in words} | {w[:5] + "*" for w in words}


def rule_votes(text: str, found: set[str]) -> list[bool]:
    """Whether each lexicon and each pattern fires."""
    return ([not found.isdisjoint(words.split()) for words in LEXICONS.values()]
            + [bool(re.search(p, text)) for p in PATTERNS.values()])


def label_posteriors(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray,
                     rounds: int = 20) -> np.ndarray:
    """Probability of label 1 for each row, given binary votes (rows by voters).

    The label is a vote for either class, and the first guess.  Each round estimates from the
    current posteriors how often every voter fires in either class, and the correlations
    between voters that the classes don't explain.  A voter's evidence counts less the more
    others repeat it, so ten copies of one rule weigh as much as the rule; a voter that
    doesn't fire abstains.
    """
    votes = np.column_stack([votes, labels == 1, labels == 0]).astype(float)
    posterior = np.clip(labels, 0.02, 0.98).astype(float)
    for _ in range(rounds):
        toxic, clean = weights * posterior, weights * (1 - posterior)
        fires = [(w @ votes + 0.1) / (w.sum() + 0.2) for w in (toxic, clean)]
        rest = votes - np.outer(posterior, fires[0]) - np.outer(1 - posterior, fires[1])
        cover = (rest * weights[:, None]).T @ rest
        scale = np.sqrt(np.diag(cover)) + 1e-9
        echoes = np.clip(cover / np.outer(scale, scale), 0, 1)
        echoes[-2:, :] = echoes[:, -2:] = 0  # people don't echo the rules
        share = 1 / np.maximum(1, echoes.sum(axis=0))
        evidence = votes @ (share * np.log(fires[0] / fires[1]))
        prior = math.log((toxic.sum() + 0.1) / (clean.sum() + 0.1))
        updated = 1 / (1 + np.exp(-np.clip(evidence + prior, -30, 30)))
        if np.abs(updated - posterior).max(initial=0) < 1e-4:
            break
        posterior = updated
    return posterior


def fit_linear(rows: list[list[int]], width: int, targets: np.ndarray, weights: np.ndarray,
               steps: int = 400, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on sets of feature numbers; the last coefficient is the constant."""
    sizes = np.array([len(r) for r in rows])
    column = np.array([f for r in rows for f in r], np.int64)
    row = np.repeat(np.arange(len(rows)), sizes)
    weights = weights / weights.sum()
    average = float(weights @ targets)
    coefficients = np.zeros(width + 1)
    coefficients[-1] = math.log((average + 1e-3) / (1 - average + 1e-3))
    momentum, squares = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        scores = np.bincount(row, coefficients[column], len(rows)) + coefficients[-1]
        error = weights * (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - targets)
        gradient = np.append(np.bincount(column, error[row], width), error.sum())
        gradient[:-1] += decay * coefficients[:-1]
        momentum = 0.9 * momentum + 0.1 * gradient
        squares = 0.99 * squares + 0.01 * gradient ** 2
        coefficients -= 0.05 * (momentum / (1 - 0.9 ** step)) / (
            np.sqrt(squares / (1 - 0.99 ** step)) + 1e-8)
    return coefficients


def marked_features(sample: DataFrame, totals: dict[int, int]) -> list[str]:
    """Features much more frequent in toxic than in clean texts of ``sample`` (label, text),
    strongest evidence first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                counts = {0: Counter(), 1: Counter()}
                for label, text in zip(part.column(0).to_pylist(), texts):
                    counts[label].update(features(text))
                for label, found in counts.items():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(list(found), pa.string()),
                         pa.array([label] * len(found), pa.int32()),
                         pa.array(list(found.values()), pa.int64())], ["feature", "label", "n"])

    share = {y: F.sum(F.when(F.col("label") == y, F.col("n")).otherwise(0)) for y in (0, 1)}
    counted = (sample.mapInArrow(count, "feature string, label int, n bigint")
               .groupBy("feature").agg(share[0].alias("clean"), share[1].alias("toxic")))
    # Likelihood ratio of the feature's own share of toxic texts against the share overall.
    toxic, clean = F.col("toxic"), F.col("clean")
    share = totals[1] / (totals[0] + totals[1])
    evidence = (toxic * F.log(toxic / (toxic + clean) / share)
                + F.when(clean > 0, clean * F.log(clean / (toxic + clean) / (1 - share)))
                .otherwise(0))
    return [r["feature"] for r in counted.where(
        (toxic > 0) & (toxic / (toxic + clean) > share) & (evidence > EVIDENCE))
            .orderBy(F.desc(evidence), "feature").limit(FEATURES).collect()]


def train(texts: DataFrame, labels: DataFrame, label_column: str = "toxic") -> dict[str, float]:
    """Coefficients by feature, the constant under the empty string.

    Fitted on labelled rows: ``texts`` (doc_id, text) and ``labels`` (doc_id, 0 or 1).  Uses at
    most ``SAMPLE_PER_CLASS`` rows of each class, chosen by a hash of the id, and weighs them
    by what they stand for.  Rows without an id, a label or a text are left out.  Without
    examples of both classes every text gets the same low score.
    """
    spark = texts.sparkSession
    send_few_rows(spark)
    labelled = (labels.select("doc_id", F.col(label_column).cast("int").alias("label"))
                .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).distinct())
    chosen = [labelled.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(SAMPLE_PER_CLASS) for y in (0, 1)]
    path = scratch_folder(spark, "labelled-texts")
    (texts.select("doc_id", "text").where(F.col("text").isNotNull())
     .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
     .select("label", "text").write.parquet(path))
    sample = spark.read.parquet(path)
    held = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if held.keys() != {0, 1}:
        return {"": -5.0}
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    marked = marked_features(sample, held)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {f: i for i, f in enumerate(marked)}
        for batch in batches:
            for part, texts in slices(batch):
                sets = [features(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0),
                     pa.array([rule_votes(t, s) for t, s in zip(texts, sets)],
                              pa.list_(pa.bool_())),
                     pa.array([sorted(number[f] for f in s & number.keys()) for s in sets],
                              pa.list_(pa.int32()))], ["label", "votes", "found"])

    rows = sorted(sample.mapInArrow(describe, "label int, votes array<boolean>, found array<int>")
                  .collect())
    y = np.array([r["label"] for r in rows])
    weights = np.where(y == 1, totals[1] / held[1], totals[0] / held[0])
    markers = np.zeros((len(rows), min(MARKERS, len(marked))), bool)
    for i, row in enumerate(rows):
        markers[i, [f for f in row["found"] if f < markers.shape[1]]] = True
    votes = np.column_stack([np.array([r["votes"] for r in rows], bool), markers])
    posterior = label_posteriors(votes, y, weights)
    coefficients = fit_linear([r["found"] for r in rows], len(marked), posterior, weights)
    return dict(zip([*marked, ""], coefficients.tolist()))


def scores(texts: list[str], model: dict[str, float]) -> np.ndarray:
    """Probability that each text is toxic."""
    sums = [model[""] + math.fsum(map(model.__getitem__, features(t) & model.keys()))
            for t in texts]
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def score_texts(docs: DataFrame, model: dict[str, float], id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row (id, score from 0 to 1) for each row of ``docs``.

    NULL and empty texts get the score of a text without any marked word.  Rows with equal or
    NULL ids stay separate; other columns are not read.
    """
    send_few_rows(docs.sparkSession)
    rows = docs.select(docs[id_column].alias("id"), text_of(docs, text_column).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(scores(texts, model))], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(score, f"id {kind}, score double")
            .withColumnRenamed("id", id_column))


def drop_toxic(docs: DataFrame, model: dict[str, float], threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    send_few_rows(docs.sparkSession)
    column = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.compute.fill_null(batch.column(column), "")
            whole = pa.RecordBatch.from_arrays([texts], ["text"])
            clean = [score < threshold for _, part in slices(whole) for score in scores(part, model)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(doc_id: str = "doc_id", folds: int = 4, fold: int = 2) -> F.Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Scores of all documents by a model trained on the labels outside the held-out fold."""
    model = train(docs, labels.where(~is_held_out()))
    return score_texts(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
