"""Toxicity scores learnt from confirmed toxic documents and unlabelled text.

Only "toxic" is a trusted label: a document without it may still be toxic.
The classifier therefore minimises the non-negative risk estimator for
positive and unlabelled data, which corrects for the share of toxic documents
hidden in the unlabelled ones.  That share is estimated from the texts
themselves: among those that score highest, nearly all are toxic, so their
number against the confirmed toxic ones found there tells how many there are
in all.  Features are the presence of words and of their beginnings, so that
inflected and compound forms count as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tripwise.llm.hashing import RangeHash, byte_values, lower, text_slices, words
from tripwise.session import stored

#: Confirmed toxic documents that the classifier is fitted on, at most, and as many unlabelled ones.
TRAINING_ROWS = 20_000
#: Score from which a document counts as toxic.
TOXIC_FROM = 0.3
#: Lengths in bytes of the word beginnings used as features, besides whole words.
BEGINNINGS = (4, 5, 6)
FEATURE_BITS = 22
#: Features kept, at most, and how clearly (in standard errors) they must favour toxic documents.
MOST_FEATURES, LEAST_EVIDENCE = 4000, 4.0
_STEPS, _RATE, _DECAY = 400, 0.1, 1e-4
#: Share of toxic documents assumed while the real one is being estimated, and where too few examples tell it.
_FIRST_PRIOR = 0.05


class ToxicityModel(NamedTuple):
    features: np.ndarray  #: sorted feature numbers
    weights: np.ndarray
    bias: float


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and feature number of every word and word beginning, with repeats."""
    starts, ends, first = words(data, offsets)
    span_hash = RangeHash(byte_values(lower(data)))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    texts, hashes = [text], [span_hash(starts, ends) ^ np.uint64(1)]
    for length in BEGINNINGS:
        long_enough = ends - starts >= length
        texts.append(text[long_enough])
        hashes.append(span_hash(starts[long_enough], starts[long_enough] + length))
    return np.concatenate(texts), (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            text, feature = text_features(data, offsets)
            both = np.unique(text << FEATURE_BITS | feature)
            sizes = np.bincount(both >> FEATURE_BITS, minlength=len(rows))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array((both & ((1 << FEATURE_BITS) - 1)).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([rows.column("toxic"), rows.column("part"), lists], names=["toxic", "part", "features"])


def non_negative_pu(rows: np.ndarray, columns: np.ndarray, positive: np.ndarray, width: int, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model; ``rows`` and ``columns`` name the features present.

    The ``positive`` rows are toxic examples, the others a sample of all texts,
    of which the share ``prior`` is toxic.  While the estimated risk on clean
    text is negative, which only over-fitting can bring about, steps go
    against its gradient; steps shrink to nothing.  Last, the bias is moved so
    that the other texts' mean score is the prior, which over-fitting exceeds.
    """
    n = len(positive)
    toxic, every = positive / positive.sum(), ~positive / (~positive).sum()
    weights, bias = np.zeros(width), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, _STEPS + 1):
        margin = np.bincount(rows, weights=weights[columns], minlength=n) + bias
        clean_loss, as_toxic = np.logaddexp(0, margin), 1 / (1 + np.exp(-margin))
        slope = (every - prior * toxic) * as_toxic
        slope = slope + prior * toxic * (as_toxic - 1) if (every - prior * toxic) @ clean_loss >= 0 else -slope
        gradient = np.append(np.bincount(columns, weights=slope[rows], minlength=width) + _DECAY * weights, slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        change = _RATE * (1 - (step - 1) / _STEPS) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    margin = np.bincount(rows, weights=weights[columns], minlength=n)[~positive]
    low, high = -margin.max() - 40, -margin.min() + 40
    for _ in range(60):
        bias = (low + high) / 2
        low, high = (low, bias) if (1 / (1 + np.exp(-margin - bias))).mean() > prior else (bias, high)
    return weights, float(bias)


def toxic_share(toxic: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of toxic texts among unlabelled ones, from scores that the fit has not seen.

    Above any score, the unlabelled texts' share divided by the toxic examples'
    share is at least the share sought, and equals it where no clean text
    scores as high.  The score is taken at which this ratio, widened by its
    sampling error, is smallest.  Where even that exceeds a half, the texts are
    too few or too alike to tell, and a small share is assumed.
    """
    bars = np.unique(toxic)
    found = 1 - np.searchsorted(np.sort(toxic), bars) / len(toxic)
    passing = 1 - np.searchsorted(np.sort(unlabelled), bars) / len(unlabelled)
    error = np.sqrt(np.log(40) / 2) * (len(toxic) ** -0.5 + len(unlabelled) ** -0.5)
    best = np.argmin((passing + error) / found)
    if (passing[best] + error) / found[best] > 0.5:
        return _FIRST_PRIOR
    return float(np.clip(passing[best] / found[best], 1 / (len(unlabelled) + 1), 0.9))


def _telling_features(found: DataFrame, n: int, n_toxic: int) -> np.ndarray:
    """The features that most clearly favour the ``n_toxic`` toxic examples over the other ``n - n_toxic`` texts, sorted."""
    share, n_other = F.col("texts") / n, n - n_toxic
    lead = F.col("toxic_texts") / n_toxic - (F.col("texts") - F.col("toxic_texts")) / n_other
    evidence = lead / F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_other) + 1e-12)
    counts = found.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(F.count("*").alias("texts"), F.count_if(F.col("toxic") == 1).alias("toxic_texts"))
    clear = counts.withColumn("evidence", evidence).filter((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("toxic_texts") >= 3))
    return np.sort(np.array([row.feature for row in clear.orderBy(F.desc("evidence"), "feature").limit(MOST_FEATURES).select("feature").collect()], dtype=np.int64))


def _places(kept: np.ndarray):
    """Reduces each text's features to the kept ones, as places in their list."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("features")
            text, feature = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths())), np.asarray(lists.flatten())
            known = np.isin(feature, kept)
            bounds = np.append(0, np.cumsum(np.bincount(text[known], minlength=len(lists)))).astype(np.int32)
            places = pa.array(np.searchsorted(kept, feature[known]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("part"), pa.ListArray.from_arrays(pa.array(bounds), places)], names=["toxic", "part", "features"])

    return scan


def _sample(ids: DataFrame, most_rows: int) -> DataFrame:
    """Of the ids, those with the smallest hashes; null ids take no part."""
    return ids.filter("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).distinct()


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS, prior: float | None = None) -> ToxicityModel | None:
    """Fit on confirmed toxic documents and on a sample of all documents, at most ``most_rows`` of each.

    Labels other than toxic are not used: such documents count as unlabelled.
    ``prior`` is the share of toxic documents among all; it is estimated if
    not given.  None without at least two toxic and two unlabelled texts.
    """
    toxic = _sample(labels.filter("toxic = 1").select("doc_id").distinct(), most_rows).withColumn("toxic", F.lit(1))
    examples = toxic.union(_sample(docs.select("doc_id"), most_rows).withColumn("toxic", F.lit(0)))
    part = (F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(2))).cast("int").alias("part")
    texts = docs.select("doc_id", "text").join(F.broadcast(examples), "doc_id").select("toxic", part, "text")
    found = stored(texts.mapInArrow(_distinct_features, "toxic int, part int, features array<int>"), "text-features")
    n, n_toxic = found.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    if min(n_toxic, n - n_toxic) < 2:
        return None
    kept = _telling_features(found, n, n_toxic)
    held = found.mapInArrow(_places(kept), "toxic int, part int, features array<int>").toArrow().combine_chunks()
    positive, second = np.asarray(held.column("toxic")) == 1, np.asarray(held.column("part")) == 1
    lists = held.column("features").combine_chunks()
    rows, columns = np.repeat(np.arange(n), np.asarray(lists.value_lengths())), np.asarray(lists.flatten())
    if prior is None:
        prior = _estimated_prior(rows, columns, positive, second, len(kept))
    weights, bias = non_negative_pu(rows, columns, positive, len(kept), prior)
    return ToxicityModel(kept, weights, bias)


def _estimated_prior(rows: np.ndarray, columns: np.ndarray, positive: np.ndarray, second: np.ndarray, width: int) -> float:
    """Toxic share of the unlabelled texts: each half is scored by a fit on the other, and the results are averaged."""
    shares = []
    for held_back in (second, ~second):
        if min((positive & held_back).sum(), (~positive & held_back).sum(), (positive & ~held_back).sum(), (~positive & ~held_back).sum()) == 0:
            continue
        place, fitted = np.cumsum(~held_back) - 1, ~held_back[rows]
        weights, bias = non_negative_pu(place[rows[fitted]], columns[fitted], positive[~held_back], width, _FIRST_PRIOR)
        score = np.bincount(rows, weights=weights[columns], minlength=len(positive)) + bias
        shares.append(toxic_share(score[positive & held_back], score[~positive & held_back]))
    return float(np.mean(shares)) if shares else _FIRST_PRIOR


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Between 0 and 1, higher for toxic texts; null counts as empty, and without a model all scores are 0."""
    if model is None:
        return F.lit(0.0)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        table = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        table[model.features] = model.weights
        for rows, data, offsets in text_slices(pa.RecordBatch.from_arrays([texts], names=["text"])):
            which, feature = text_features(data, offsets)
            known = table[feature] != 0
            both = np.unique(which[known] << FEATURE_BITS | feature[known])
            margin = np.bincount(both >> FEATURE_BITS, weights=table[both & ((1 << FEATURE_BITS) - 1)], minlength=len(rows)) + model.bias
            parts.append(1 / (1 + np.exp(-margin)))
        return pa.array(np.concatenate(parts))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, with a quarter of the ids held out from learning.

    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from a score of 0.3).  Labels and texts of held-out ids
    are never learnt from.  Null and empty texts get the score of a text without features;
    repeated rows score alike; other columns are ignored.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs.filter(~held_out), labels.filter(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def toxic_documents(spark, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
