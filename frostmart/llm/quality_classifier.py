"""A quality score from learned subword embeddings.

A word's vector is the mean of the vectors of its hashed features: the word,
its ends and its character n-grams. A document is the mean of its words and
word pairs, and a softmax over two classes turns it into a probability. Vectors and output are
trained together by stochastic gradient descent on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from frostmart.llm.subwords import labelled_sample, subword_features
from frostmart.llm.words import Words, bounded_slices, find_words, mix, text_bytes

#: Labelled documents and characters that the model learns from at most.
TRAINING_ROWS = 4_000
TRAINING_CHARS = 15_000_000
BUCKETS = 1 << 17
DIMENSIONS = 8
#: Training goes over the sample so often that the model takes about this many steps, and three times at least.
STEPS = 700
BATCH = 32
RATE = 4.0
SIZES = (3,)


@dataclass
class QualityModel:
    """`vectors` (dimension, feature) of the features; `output` maps a document's vector and a
    constant to two classes."""

    vectors: np.ndarray
    output: np.ndarray

    def probabilities(self, documents: np.ndarray) -> np.ndarray:
        raw = np.c_[documents, np.ones(len(documents))] @ self.output
        raised = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)


class Features:
    """Features of a batch of texts: those of its distinct words, and one for every word pair.

    A pair's hash combines its words so that a word after itself always gives
    the same feature, whatever the word.
    """

    def __init__(self, words: Words):
        self.texts = len(words.first) - 1
        self.text = words.text_of_word()
        self.place, _ = pd.factorize(words.code)
        seen = np.zeros(self.place.max(initial=-1) + 1, np.int64)
        seen[self.place] = np.arange(len(self.place))
        self.owner, self.feature = subword_features(words, seen, SIZES, BUCKETS)
        self.part = 1 / np.bincount(self.owner, minlength=len(seen))
        before = np.concatenate([[0], words.code[:-1]]).astype(np.uint64)[: len(words.code)]
        before[words.first[:-1][words.count() > 0]] = 0
        self.pair = (mix(words.code ^ before) % np.uint64(BUCKETS)).astype(np.int64)
        self.share = 0.5 / np.maximum(words.count(), 1)

    def document_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """Mean over the words and pairs of every text; zeros for a text without words."""
        columns = []
        for vector in vectors:
            word = np.bincount(self.owner, vector[self.feature], minlength=len(self.part)) * self.part
            both = word[self.place] + vector[self.pair]
            columns.append(np.bincount(self.text, both, minlength=self.texts) * self.share)
        return np.stack(columns, axis=1)

    def descend(self, vectors: np.ndarray, slope: np.ndarray) -> None:
        """Subtract from the vectors what a change of the documents' vectors by `slope` asks for."""
        for vector, change in zip(vectors, (slope * self.share[:, None]).T):
            by_word = change[self.text]
            of_word = np.bincount(self.place, by_word, minlength=len(self.part)) * self.part
            np.subtract.at(vector, self.pair, by_word)
            np.subtract.at(vector, self.feature, of_word[self.owner])


def train(texts: pa.Array, label: np.ndarray, seed: int = 1) -> QualityModel:
    """Fit the model to texts with labels 0 and 1; without any, every score is one half."""
    rng = np.random.default_rng(seed)
    model = QualityModel(rng.uniform(-0.5, 0.5, (DIMENSIONS, BUCKETS)) / DIMENSIONS, np.zeros((DIMENSIONS + 1, 2)))
    order = rng.permutation(len(label))
    batches = [order[at : at + BATCH] for at in range(0, len(order), BATCH)]
    prepared = [Features(find_words(*text_bytes(texts.take(pa.array(rows))))) for rows in batches]
    epochs = max(3, STEPS // max(len(batches), 1))
    for epoch in range(epochs):
        rate = RATE * (1 - epoch / epochs)
        for b in rng.permutation(len(batches)):
            documents = prepared[b].document_vectors(model.vectors)
            error = model.probabilities(documents) - np.eye(2)[label[batches[b]]]
            slope = error @ model.output[:-1].T
            model.output -= rate * np.c_[documents, np.ones(len(documents))].T @ error / len(documents)
            prepared[b].descend(model.vectors, rate * slope)
    return model


def fit_quality_model(labelled: DataFrame) -> QualityModel:
    """Train on a bounded sample of `labelled`: text and label (0 or 1)."""
    sample = labelled_sample(labelled, TRAINING_ROWS, TRAINING_CHARS)
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.int64))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row of `docs`: the probability of label 1.

    A text without words, or null, has the score of an average over nothing:
    what the labels' shares alone suggest.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.vectors.astype(np.float32), model.output))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = QualityModel(*shared.value)
        for batch in bounded_slices(batches):
            words = find_words(*text_bytes(batch.column("text")))
            likely = fitted.probabilities(Features(words).document_vectors(fitted.vectors))[:, 1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(likely)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
