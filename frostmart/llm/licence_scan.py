"""Find licence wording in documents, whole or with small changes.

A generalised suffix automaton holds every run of words of all licence
templates. Reading a text word by word, it always knows the longest run ending
there that some template has (the matching statistics). Long runs that follow
each other in a text as they do in a template are chained into one span, which
counts if it covers most of the template. Phrases that name a licence are
templates too; the automaton reports each place where one stands in full.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from frostmart.llm.licence_texts import PHRASES, TEMPLATES
from frostmart.llm.words import bounded_slices, byte_kinds, find_words, lower_ascii, text_bytes

#: Words in a run that can be part of a span.
MIN_RUN = 4
#: Words of other text between two runs of a span at most.
MAX_GAP = 12
#: Part of a template that a span covers at least.
MIN_COVERED = 0.75

_WORDS = byte_kinds(separator=[b for b in range(128) if not (chr(b).isdigit() or chr(b).isalpha())])


def _codes(text: str) -> np.ndarray:
    return find_words(*_one_text(text), _WORDS).code


def _one_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    data, start = text_bytes(pa.array([text]))
    return lower_ascii(data), start


class LicenceAutomaton:
    """Suffix automaton over the words of all templates and phrases.

    State s stands for runs that end at the same places: `places[s]` lists
    them as (template, words up to there), and `phrases[s]` the phrases that
    end there, as (words, label).
    """

    def __init__(self, templates: Sequence[tuple[str, str]], phrases: Mapping[str, str]):
        wording = [_codes(text) for _, text in templates] + [_codes(text) for text in phrases]
        self.labels = [label for label, _ in templates]
        self.lengths = [len(words) for words in wording]
        self.vocabulary = np.unique(np.concatenate(wording))
        self.follow: list[dict[int, int]] = [{}]
        self.shorter, self.longest = [-1], [0]
        ends: list[set] = [set()]
        for number, words in enumerate(wording):
            state = 0
            for at, word in enumerate(np.searchsorted(self.vocabulary, words).tolist(), 1):
                state = self._extend(state, word, ends)
                ends[state].add((number, at))
        for state in sorted(range(1, len(ends)), key=lambda s: -self.longest[s]):
            ends[self.shorter[state]] |= ends[state]
        names = list(phrases.values())
        whole = lambda end: end[0] >= len(templates) and end[1] == self.lengths[end[0]]
        self.places = [sorted(e for e in found if e[0] < len(templates)) for found in ends]
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in ends]
        for state in sorted(range(1, len(ends)), key=lambda s: self.longest[s]):
            up = self.shorter[state]
            own = {
                (self.lengths[number], names[number - len(templates)])
                for number, at in filter(whole, ends[state])
                if self.longest[up] < self.lengths[number] <= self.longest[state]
            }
            self.phrases[state] = sorted(own) + self.phrases[up]
        #: Which words of the vocabulary are phrases by themselves.
        self.alone = np.zeros(len(self.vocabulary), bool)
        for word, state in self.follow[0].items():
            self.alone[word] = any(size == 1 for size, _ in self.phrases[state])

    def _extend(self, last: int, word: int, ends: list[set]) -> int:
        """The state of the run of `last` with one more word."""
        known = self.follow[last].get(word)
        if known is not None and self.longest[known] == self.longest[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known, ends)
        new = self._add({}, 0, self.longest[last] + 1, ends)
        while last >= 0 and word not in self.follow[last]:
            self.follow[last][word] = new
            last = self.shorter[last]
        if last >= 0:
            known = self.follow[last][word]
            exact = self.longest[known] == self.longest[last] + 1
            self.shorter[new] = known if exact else self._split(last, word, known, ends)
        return new

    def _split(self, last: int, word: int, known: int, ends: list[set]) -> int:
        """Give the shorter runs of `known` a state of their own."""
        part = self._add(dict(self.follow[known]), self.shorter[known], self.longest[last] + 1, ends)
        self.shorter[known] = part
        while last >= 0 and self.follow[last].get(word) == known:
            self.follow[last][word] = part
            last = self.shorter[last]
        return part

    def _add(self, follow: dict[int, int], shorter: int, longest: int, ends: list[set]) -> int:
        self.follow.append(follow)
        self.shorter.append(shorter)
        self.longest.append(longest)
        ends.append(set())
        return len(ends) - 1

    def read(self, words: Sequence[int], at: int) -> tuple[list, list]:
        """Phrases as (first word, last word, label) and longest runs as (first word, last word, state)
        in a stretch of vocabulary words that begins at word `at` of its text."""
        named, runs, state, length = [], [], 0, 0
        for i, word in enumerate(words, at):
            if word not in self.follow[state]:
                if length >= MIN_RUN:
                    runs.append((i - length, i - 1, state))
                while state and word not in self.follow[state]:
                    state = self.shorter[state]
                    length = self.longest[state]
            if word in self.follow[state]:
                state, length = self.follow[state][word], length + 1
                named += [(i - size + 1, i, label) for size, label in self.phrases[state] if size <= length]
        if length >= MIN_RUN:
            runs.append((at + len(words) - length, at + len(words) - 1, state))
        return named, runs

    def spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, str, float]]:
        """Chains of runs as (first word, last word, label, covered part of the template).

        Licences quote each other's wording, so of chains that overlap the one that covers most stays.
        """
        found, open_chains = [], {}

        def close(template: int) -> None:
            first, last, _, covered = open_chains.pop(template)
            if covered >= MIN_COVERED * self.lengths[template]:
                found.append((-covered, -covered / self.lengths[template], first, last, self.labels[template]))

        for first, last, state in runs:
            size = last - first + 1
            by_template: dict[int, list[int]] = {}
            for template, end in self.places[state]:
                by_template.setdefault(template, []).append(end)
            for template, ends in by_template.items():
                chain = open_chains.get(template)
                later = [end for end in ends if chain and end > chain[2]]
                if chain and (not later or first - chain[1] > MAX_GAP):
                    close(template)
                    chain = None
                if chain:
                    new = min(later[0] - chain[2], last - chain[1], size)
                    open_chains[template] = (chain[0], last, later[0], chain[3] + new)
                else:
                    open_chains[template] = (first, last, ends[0], size)
        for template in list(open_chains):
            close(template)
        best: list[tuple[int, int, str, float]] = []
        for _, part, first, last, label in sorted(found):
            at = bisect(best, (first,))
            if (at == 0 or best[at - 1][1] < first) and (at == len(best) or best[at][0] > last):
                best.insert(at, (first, last, label, -part))
        return best


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """(doc_id, n_words, phrases, spans) for every row of `docs`.

    Both lists hold structs of first_word, last_word and label, counted in words of the
    text from 0; spans also have the `covered` part of their template. Words are
    runs of letters, digits and characters beyond ASCII, A-Z as a-z. A null text
    has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LicenceAutomaton(templates, phrases))
    place = [("first_word", pa.int64()), ("last_word", pa.int64()), ("label", pa.string())]
    phrase_type, span_type = (pa.list_(pa.struct(p)) for p in (place, [*place, ("covered", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in bounded_slices(batches):
            data, text_start = text_bytes(batch.column("text"))
            words = find_words(lower_ascii(data), text_start, _WORDS)
            named, runs = _read_texts(automaton, words)
            spans = {text: automaton.spans(found) for text, found in runs.items()}
            rows = range(batch.num_rows)
            keys = ["first_word", "last_word", "label", "covered"]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(words.count()),
                    pa.array([[dict(zip(keys, x)) for x in named.get(i, ())] for i in rows], phrase_type),
                    pa.array([[dict(zip(keys, x)) for x in spans.get(i, ())] for i in rows], span_type),
                ],
                names=["doc_id", "n_words", "phrases", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = "first_word: long, last_word: long, label: string"
    return docs.select("doc_id", "text").mapInArrow(
        scan,
        f"doc_id {kind}, n_words long, phrases array<struct<{fields}>>, spans array<struct<{fields}, covered: double>>",
    )


def _read_texts(automaton: LicenceAutomaton, words) -> tuple[dict, dict]:
    """Phrases and runs by text. Only stretches of two or more words that templates use are
    read, and single words that are phrases: any other word ends every match."""
    number = np.minimum(np.searchsorted(automaton.vocabulary, words.code), len(automaton.vocabulary) - 1)
    used = automaton.vocabulary[number] == words.code
    owner = words.text_of_word()
    joined = used[1:] & used[:-1] & (owner[1:] == owner[:-1])
    joined = np.concatenate([[False], joined, [False]])
    edge = np.diff(joined.astype(np.int8))
    single = np.flatnonzero(used & automaton.alone[number] & ~joined[:-1] & ~joined[1:])
    named, runs = {}, {}
    starts = np.sort(np.concatenate([np.flatnonzero(edge == 1), single]))
    stops = np.sort(np.concatenate([np.flatnonzero(edge == -1), single])) + 1
    texts = owner[starts] if len(starts) else starts
    for start, stop, text, at in zip(
        starts.tolist(), stops.tolist(), texts.tolist(), (starts - words.first[texts]).tolist()
    ):
        found = automaton.read(number[start:stop].tolist(), at)
        for all_found, new in zip((named, runs), found):
            if new:
                all_found.setdefault(text, []).extend(new)
    return named, runs
