"""Encode texts to the ids of an existing BPE tokenizer, and decode ids to text.

White space always ends a token, so a text's ids are those of its words, one
after the other. Each task keeps a table of the distinct words it has met: the
tokenizer encodes a word once, and the words' ids are joined back by position.
Decoding joins ids to the pieces of the vocabulary.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from frostmart.llm.words import Words, bounded_slices, find_words, ranges, release_memory, text_bytes

#: Distinct words in a task's table at most; beyond it, the table starts anew.
TABLE_WORDS = 200_000
#: Words in one call of the tokenizer, whose results take a hundred times the room of their ids.
CALL_WORDS = 4096
#: Texts decoded at a time.
DECODED_ROWS = 64


class WordTable:
    """Ids of the distinct words met so far, in one flat array."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.row: dict[int, int] = {}
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and the number of ids of each word."""
        place, distinct = pd.factorize(words.code)
        if len(self.row) + len(distinct) > TABLE_WORDS:
            self.clear()
        codes = distinct.tolist()
        new = np.array([i for i, code in enumerate(codes) if code not in self.row], np.int64)
        if len(new):
            seen = np.zeros(len(distinct), np.int64)
            seen[place[::-1]] = np.arange(len(place))[::-1]
            raw = words.data.tobytes()
            at = seen[new]
            texts = [raw[a:b].decode() for a, b in zip(words.start[at].tolist(), words.end[at].tolist())]
            self.row.update(zip([codes[i] for i in new.tolist()], range(len(self.row), len(self.row) + len(new))))
            ids, counts = [self.ids], []
            for first in range(0, len(texts), CALL_WORDS):
                called = self.tokenizer.encode_batch_fast(texts[first : first + CALL_WORDS], add_special_tokens=False)
                encoded = [e.ids for e in called]
                counts += map(len, encoded)
                ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
            self.ids = np.concatenate(ids)
        row = np.fromiter(map(self.row.__getitem__, codes), np.int64, len(codes))[place]
        length = self.first[row + 1] - self.first[row]
        return self.ids[ranges(self.first[row], length)], length


def _share(df: DataFrame, tokenizer_file: str) -> str:
    """Send the tokenizer's file to every executor; its name there."""
    df.sparkSession.sparkContext.addFile(tokenizer_file)
    return tokenizer_file.rstrip("/").rpartition("/")[2]


def _load(name: str) -> Tokenizer:
    # Spark already runs a task per core; threads of the tokenizer would only add memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer) -> Iterator[pa.RecordBatch]:
    table = WordTable(tokenizer)
    for batch in bounded_slices(batches):
        words = find_words(*text_bytes(batch.column("text")))
        ids, length = table.encode(words)
        release_memory()  # what the tokenizer's results took
        total = np.concatenate([[0], np.cumsum(length)])
        lists = pa.ListArray.from_arrays(pa.array(total[words.first].astype(np.int32)), pa.array(ids))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer) -> Iterator[pa.RecordBatch]:
    pieces = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])
    for batch in batches:
        for at in range(0, batch.num_rows, DECODED_ROWS):
            part = batch.slice(at, DECODED_ROWS)
            ids = part.column("ids")
            bounds = pc.subtract(ids.offsets, ids.offsets[0])
            text = pc.binary_join(pa.ListArray.from_arrays(bounds, pieces.take(ids.flatten())), " ")
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, text], names=["doc_id", "ids", "text"])


def _id_type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids) for every row of `docs`: the ids of its whole text, without special
    tokens around it. Null and empty texts have none."""
    name = _share(docs, tokenizer_file)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encode(batches, _load(name)), f"doc_id {_id_type(docs)}, ids array<int>"
    )


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, text): the pieces of the ids, special tokens included, with a space between."""
    name = _share(encoded, tokenizer_file)
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decode(batches, _load(name)), f"doc_id {_id_type(encoded)}, ids array<int>, text string"
    )


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """`decode_ids` of `encode_texts`, in one Python process per task instead of two."""
    name = _share(docs, tokenizer_file)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(name)
        yield from _decode(_encode(batches, tokenizer), tokenizer)
        # The process lives on, and the tokenizer takes more room than the texts.
        del tokenizer
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(both, f"doc_id {_id_type(docs)}, ids array<int>, text string")
