"""Rearrange texts so that a language model learns to fill in a missing middle.

A text is cut in two places into prefix, middle and suffix. The middle goes to
the end, after marks that say which part is which, so that a model that reads
left to right writes it with both sides known. Cuts fall between lines.

A long text is not searched line by line for its cuts. Its bytes are divided
into blocks of a fixed size, and a Fenwick tree over the blocks holds how many
lines end in them and how many characters they have. One descent through the
tree finds the block of a cut and the characters before it; only that block is
then searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from frostmart.llm.words import bounded_slices, text_bytes

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Bytes of text in one block of the tree.
BLOCK_BYTES = 4096

_NEWLINE = 10


class BlockCounts:
    """Fenwick tree over the blocks of one text: line ends and characters.

    Entry i sums the blocks from i - lowbit(i) to i - 1, lowbit(i) being the
    lowest set bit of i.
    """

    def __init__(self, data: np.ndarray, block: int = BLOCK_BYTES):
        self.data, self.block = data, block
        starts = np.arange(0, len(data), block)
        upto = np.zeros((len(starts) + 1, 2), np.int64)
        if len(starts):
            for column, counted in enumerate((data == _NEWLINE, (data & 0xC0) != 0x80)):
                np.cumsum(np.add.reduceat(counted, starts, dtype=np.int64), out=upto[1:, column])
        number = np.arange(len(upto))
        self.tree = (upto - upto[number & (number - 1)]).tolist()
        self.line_ends, self.chars = upto[-1].tolist()
        #: Lines, the last of which may have no end.
        self.units = self.line_ends + int(len(data) > 0 and data[-1] != _NEWLINE)

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and characters of the first `units` lines."""
        if units > self.line_ends:
            return len(self.data), self.chars
        if units == 0:
            return 0, 0
        at = chars = 0
        step = 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if at + step < len(self.tree) and self.tree[at + step][0] < units:
                at += step
                units -= self.tree[at][0]
                chars += self.tree[at][1]
        start = at * self.block
        inside = self.data[start : start + self.block]
        length = int(np.flatnonzero(inside == _NEWLINE)[units - 1]) + 1
        return start + length, chars + int(np.count_nonzero((inside[:length] & 0xC0) != 0x80))


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """One row per row of `docs`: doc_id, text, form, n_units, prefix_chars, middle_chars.

    `text` is the new text and `form` its order of parts: `psm` (prefix,
    suffix, middle), `spm` (suffix, prefix, middle) or `plain`, the text as it
    was. About `percent` of the texts are rearranged, `spm_percent` of these as
    `spm`. Empty texts and those that hold one of the `marks` stay plain, and
    so their counts of characters are null. `n_units` counts lines; any part may be empty.

    Cuts and form depend on `seed` and doc_id alone, so a rerun gives the same
    result, and rows that repeat a doc_id are cut by the same draws. Reads
    `doc_id` and `text` only; a null text counts as empty, a null doc_id as an
    empty one. A task holds one text at a time in whole, or many short ones.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)])
    prefix, suffix, middle = (mark.encode() for mark in marks)

    def rearrange(data: np.ndarray, draw: list[int]) -> tuple[bytes, str, int, int | None, int | None]:
        counts, text = BlockCounts(data), data.tobytes()
        if not text or draw[2] % 100 >= percent or any(mark in text for mark in (prefix, suffix, middle)):
            return text, "plain", counts.units, None, None
        first, last = sorted(d % (counts.units + 1) for d in draw[:2])
        (a, chars_a), (b, chars_b) = counts.cut(first), counts.cut(last)
        head, tail = (prefix, text[:a]), (suffix, text[b:])
        form, parts = ("spm", (*tail, *head)) if draw[3] % 100 < spm_percent else ("psm", (*head, *tail))
        return b"".join((*parts, middle, text[a:b])), form, counts.units, chars_a, chars_b - chars_a

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches):
            data, start = text_bytes(batch.column("text"))
            rows = zip(start[:-1].tolist(), start[1:].tolist(), batch.column("draws").to_pylist())
            text, form, *numbers = zip(*(rearrange(data[a:b], draw) for a, b, draw in rows))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(text, pa.binary()).cast(pa.string()),
                    pa.array(form),
                    *(pa.array(n, pa.int64()) for n in numbers),
                ],
                names=["doc_id", "text", "form", "n_units", "prefix_chars", "middle_chars"],
            )

    return docs.select("doc_id", "text", draws.alias("draws")).mapInArrow(
        run,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, form string, n_units long, "
        "prefix_chars long, middle_chars long",
    )


def restored_text(text: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text as it was before `fill_in_middle`."""
    parts = F.split(text, "|".join(f"\\Q{mark}\\E" for mark in marks))
    part = lambda number: F.get(parts, F.lit(number))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(text)
    )
