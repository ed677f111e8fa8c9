"""Language of documents whose words may switch language within a sentence.

A linear-chain conditional random field labels every word. Hashed features of
the word (itself, its ends, its character n-grams, and whether a language's
lexicon has it) score each language; learned transitions say how readily one
language follows another. The forward-backward algorithm gives each word's
probabilities, and a document has the language with the largest mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from frostmart.llm.subwords import labelled_sample, subword_features, summed
from frostmart.llm.words import Words, bounded_slices, byte_kinds, find_words, per_text, ranges, text_bytes

UNDETERMINED = "und"
#: Labelled documents and characters that the model learns from at most.
TRAINING_ROWS = 3_000
TRAINING_CHARS = 6_000_000
BUCKETS = 1 << 16
SIZES = (1, 2, 3)
#: Words of each language that make up its lexicon.
LEXICON_WORDS = 300
#: Words in one chain; longer texts are several chains.
CHAIN_WORDS = 64
EPOCHS = 3
BATCH = 128
RATE = 0.2

_LETTERS = byte_kinds(separator=[b for b in range(128) if not chr(b).isalpha()])


def letter_words(texts: pa.Array) -> Words:
    """Lower-case words of letters; other characters beyond ASCII count as letters."""
    return find_words(*text_bytes(pc.utf8_lower(texts)), _LETTERS)


@dataclass
class LanguageModel:
    """`weights` score each language by feature, the last rows by lexicon; `moves` by the word before."""

    labels: list[str]
    lexicon: np.ndarray
    in_lexicon: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def word_features(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct word of every word, and (distinct word, feature) pairs."""
        place, distinct = pd.factorize(words.code)
        seen = np.zeros(len(distinct), np.int64)
        seen[place] = np.arange(len(place))
        owner, feature = subword_features(words, seen, SIZES, BUCKETS)
        at = np.minimum(np.searchsorted(self.lexicon, distinct), max(len(self.lexicon) - 1, 0))
        known = np.flatnonzero(self.lexicon[at] == distinct) if len(self.lexicon) else np.zeros(0, np.int64)
        word, language = np.nonzero(self.in_lexicon[at[known]])
        return place, np.concatenate([owner, known[word]]), np.concatenate([feature, BUCKETS + language])


def chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Chain and place in it of every word, and the number of chains; no chain spans two texts."""
    count = np.diff(first)
    place = np.arange(first[-1]) - np.repeat(first[:-1], count)
    per = -(-count // CHAIN_WORDS)
    chain = np.repeat(np.cumsum(per) - per, count) + place // CHAIN_WORDS
    return chain, place % CHAIN_WORDS, int(per.sum())


def forward_backward(score: np.ndarray, present: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every label at every place, and expected transitions.

    `score` is (places, chains, labels); places that are not `present` may only
    end a chain.
    """
    likely = np.exp(score - score.max(axis=2, keepdims=True))
    step = np.exp(moves)
    forward, backward = np.empty_like(likely), np.ones_like(likely)
    forward[0] = likely[0] / likely[0].sum(axis=1, keepdims=True)
    for t in range(1, len(likely)):
        now = forward[t - 1] @ step * likely[t]
        forward[t] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(likely) - 1, 0, -1):
        now = (likely[t] * backward[t]) @ step.T
        backward[t - 1] = np.where(present[t][:, None], now / now.sum(axis=1, keepdims=True), 1)
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    pair = forward[:-1, :, :, None] * step * (likely * backward)[1:, :, None, :]
    pair *= (present[1:] / pair.sum(axis=(2, 3)))[:, :, None, None]
    return both, pair.sum(axis=(0, 1))


def label_probabilities(score: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of each label for every word, given its scores and neighbours."""
    chain, place, count = chains(first)
    padded = np.zeros((CHAIN_WORDS, count, score.shape[1]), np.float32)
    present = np.zeros(padded.shape[:2], bool)
    padded[place, chain], present[place, chain] = score, True
    found = np.empty_like(score)
    for at in range(0, count, 2048):
        inside = slice(*np.searchsorted(chain, [at, at + 2048]))
        both, _ = forward_backward(padded[:, at : at + 2048], present[:, at : at + 2048], moves)
        found[inside] = both[place[inside], chain[inside] - at]
    return found


def train(texts: pa.Array, labels: list[str], seed: int = 1) -> LanguageModel:
    """Fit the model to whole texts with one language each.

    The texts are cut into stretches of a few words up to a few dozen and shuffled, so that
    chains switch language and transitions can be learned.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    words = letter_words(texts)
    language = np.repeat(np.searchsorted(names, labels), words.count()) if names else np.zeros(0, int)
    place, distinct = pd.factorize(words.code)
    often = summed(place, np.eye(len(names))[language], len(distinct)) if len(place) else np.zeros((0, len(names)))
    top = np.argsort(-often, axis=0, kind="stable")[:LEXICON_WORDS]
    chosen = np.unique(top)
    in_lexicon = np.zeros((len(distinct), len(names)), bool)
    in_lexicon[top, np.arange(len(names))] = True
    order = np.argsort(distinct[chosen])
    model = LanguageModel(
        names, distinct[chosen][order], in_lexicon[chosen][order],
        np.zeros((BUCKETS + len(names), len(names))), np.zeros((len(names), len(names))),
    )
    if len(names) < 2 or not len(place):
        return model
    place, owner, feature = model.word_features(words)
    order = np.argsort(owner, kind="stable")
    owner, feature = owner[order], feature[order]
    features_from = np.searchsorted(owner, np.arange(len(distinct) + 1))

    cuts = np.union1d(np.cumsum(rng.integers(4, 40, len(place) // 4 + 1)), words.first)
    cuts = np.union1d(cuts[cuts < len(place)], [0])
    lengths = np.diff(np.append(cuts, len(place)))
    shuffled = rng.permutation(len(cuts))
    stream = ranges(cuts[shuffled], lengths[shuffled])
    stream = stream[: max(len(stream) // CHAIN_WORDS, 1) * CHAIN_WORDS]
    stream = stream.reshape(-1, min(CHAIN_WORDS, len(stream)))
    steps, step = EPOCHS * -(-len(stream) // BATCH), 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(stream)), -(-len(stream) // BATCH)):
            chain = stream[rows].T
            rate, step = RATE * (1 - step / steps), step + 1
            used, local = np.unique(place[chain], return_inverse=True)
            count = features_from[used + 1] - features_from[used]
            active = feature[ranges(features_from[used], count)]
            of = np.repeat(np.arange(len(used)), count)
            score = summed(of, model.weights[active], len(used))[local.reshape(chain.shape)]
            truth = np.eye(len(names))[language[chain]]
            likely, moved = forward_backward(score, np.ones(chain.shape, bool), model.moves)
            slope = summed(local.ravel(), (likely - truth).reshape(-1, len(names)), len(used))
            np.subtract.at(model.weights, active, rate / 8 * slope[of])
            seen = np.einsum("tni,tnj->ij", truth[:-1], truth[1:])
            model.moves -= rate * (moved - seen) / len(rows)
    return model


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Train on a bounded sample of `labelled`: text and label (a language)."""
    sample = labelled_sample(labelled, TRAINING_ROWS, TRAINING_CHARS)
    return train(sample["text"].combine_chunks(), sample["label"].to_pylist())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs`.

    `score` is the mean probability of the language over the words. Null texts
    and texts without a letter are `und` with score 0, as is everything if the
    model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        names = np.array([*fitted.labels, UNDETERMINED], object)
        for batch in bounded_slices(batches):
            texts = batch.column("text")
            words = letter_words(texts)
            lettered = _has_letter(texts, words)
            mean = np.zeros((len(texts), len(names)))
            if len(words.code) and fitted.labels:
                place, owner, feature = fitted.word_features(words)
                score = summed(owner, fitted.weights[feature], place.max() + 1)[place].astype(np.float32)
                likely = label_probabilities(score, words.first, fitted.moves.astype(np.float32))
                total = np.concatenate([np.zeros((1, likely.shape[1])), np.cumsum(likely, axis=0, dtype=np.float64)])
                mean[:, :-1] = np.diff(total[words.first], axis=0) / np.maximum(words.count(), 1)[:, None]
            best = np.where(lettered & bool(fitted.labels), mean.argmax(axis=1), len(names) - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(names[best], pa.string()),
                    pa.array(np.clip(mean[np.arange(len(best)), best], 0, 1)),
                ],
                names=["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")


def _has_letter(texts: pa.Array, words: Words) -> np.ndarray:
    """Whether each text has a letter; only those without an ASCII letter are looked at by character."""
    found = per_text(_LETTERS[words.data].astype(bool) & (words.data < 128), words.text_start) > 0
    for at in np.flatnonzero(~found & (words.count() > 0)):
        found[at] = any(map(str.isalpha, texts[int(at)].as_py()))
    return found
