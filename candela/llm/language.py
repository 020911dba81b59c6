"""Language identification by cross-parsing.

A language is a sample of its text, held in a suffix automaton. Cross-parsing cuts a new text into
the longest phrases that occur somewhere in the sample. Text of the same language needs few, long
phrases; text of another needs many short ones. The number of phrases, times the bits that name a
place in the sample, per character, estimates the cross entropy; the lowest one wins.

The automata are flattened into transition tables, so many texts are parsed side by side.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.words import text_buffers, text_slices
from candela.session import ship_package

#: Letters kept apart; rarer ones share ``SHARED`` classes by code point.
ALPHABET, SHARED = 60, 3
#: Bytes of text parsed side by side, which take some forty times as much memory.
SLICE = 2 << 20
#: Characters parsed in one run: a phrase never crosses from one run to the next.
RUN = 1024


def letters(text: str) -> str:
    """Lower-case letters, every run of other characters being one blank."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


class Automata:
    """Suffix automata of one sample per language, as transition tables over character classes."""

    def __init__(self, samples: dict[str, str]):
        common = Counter("".join(samples.values()).replace(" ", "")).most_common(ALPHABET)
        self.languages = sorted(samples)
        self.classes = self._classes([c for c, _ in common])
        self.width = ALPHABET + SHARED + 1
        self.tables, self.bits = [], []
        for language in self.languages:
            codes = self.classes[np.frombuffer(samples[language].encode("utf-32-le"), np.uint32)]
            self.tables.append(_transitions(codes.tolist(), self.width))
            self.bits.append(float(np.log2(len(codes) + 2)))

    @staticmethod
    def _classes(common: list[str]) -> np.ndarray:
        """Class of each code point: 0 for what is no letter."""
        place = {c: i + 1 for i, c in enumerate(common)}
        return np.array([place.get(low := c.lower()[0], ALPHABET + 1 + ord(low) % SHARED) if c.isalpha() else 0
                         for c in map(chr, range(sys.maxunicode + 1))], np.uint8)

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(bits per character by row and language, letters by row)"""
        codes, bounds = self._codes(texts)
        count = np.diff(bounds)
        runs = -(-count // RUN)
        row = np.repeat(np.arange(len(count)), runs)
        start = bounds[:-1][row] + (np.arange(len(row)) - (np.cumsum(runs) - runs)[row]) * RUN
        size = np.minimum(RUN, bounds[1:][row] - start)
        order = np.argsort(-size, kind="stable")
        row, start, size = row[order], start[order], size[order]
        active = np.searchsorted(-size, -np.arange(1, int(size.max(initial=0)) + 1), "right")
        bits = np.zeros((len(count), len(self.languages)))
        for k, table in enumerate(self.tables):
            state, phrases = np.zeros(len(row), np.int32), np.ones(len(row), np.int32)
            for step, n in enumerate(active.tolist()):
                target = table[state[:n] + codes[start[:n] + step]]
                phrases[:n] += target & 1
                state[:n] = target >> 1
            bits[:, k] = np.bincount(row, phrases, len(count)) * self.bits[k]
        seen = np.concatenate(([0], np.cumsum(codes > 0)))
        return bits / np.maximum(count, 1)[:, None], seen[bounds[1:]] - seen[bounds[:-1]]

    def _codes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Character classes of all rows, with one blank for a run of other characters."""
        raw, ends = text_buffers(texts)
        points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        place = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))[ends]  # continuation bytes start none
        codes = self.classes[points]
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0
        return codes[keep], np.concatenate(([0], np.cumsum(keep)))[place]


def _transitions(codes: list[int], width: int) -> np.ndarray:
    """Flat table of a suffix automaton: target state times ``width``, times 2, plus 1 at a new phrase.

    Where no longer match exists, the text's next phrase starts with the character at hand.
    """
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new, at = len(follow), last
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and c not in follow[at]:
            follow[at][c] = new
            at = link[at]
        if at >= 0:
            target = follow[at][c]
            if length[target] > length[at] + 1:
                clone = len(follow)
                follow.append(dict(follow[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and follow[at].get(c) == target:
                    follow[at][c] = clone
                    at = link[at]
                link[target] = target = clone
            link[new] = target
        last = new
    restart = np.ones(width, np.int64)
    for c, state in follow[0].items():
        restart[c] = state * width * 2 + 1
    table = np.tile(restart, (len(follow), 1))
    for state, targets in enumerate(follow):
        for c, target in targets.items():
            table[state, c] = target * width * 2
    return table.ravel().astype(np.int32)


def learn_languages(labelled: DataFrame, documents: int = 200, characters: int = 24_000) -> Automata:
    """Automata from a bounded sample of labelled texts.

    ``labelled`` has text and lang. About ``documents`` texts of each language are drawn by the hash
    of their text, and the first ``characters`` letters and blanks that they give in turn are kept.
    Rows without text or lang teach nothing.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = labelled.groupBy("lang").count().collect()  # one row for each language
    space = 1 << 30
    draw = F.pmod(F.xxhash64("text"), F.lit(space))
    wanted = F.lit(False)
    for lang, n in counts:
        wanted |= (F.col("lang") == lang) & (draw < int(space * min(1.0, documents / n)))
    share = characters // 20
    rows = (labelled.where(wanted).select("lang", F.substring("text", 1, 2 * share).alias("text"), draw.alias("draw"))
            .distinct().orderBy("draw", "text").limit(4 * documents * max(1, len(counts))).collect())
    samples: dict[str, str] = {}
    for lang, text, _ in rows:
        if len(samples.get(lang, "")) < characters:
            samples[lang] = f"{samples.get(lang, '')} {letters(text)[:share]}".lstrip()[:characters]
    return Automata({lang: text for lang, text in samples.items() if text})


def predict_languages(docs: DataFrame, automata: Automata) -> DataFrame:
    """The language of each document's whole text.

    ``docs`` has doc_id and text; other columns are ignored. Returns for each row doc_id, lang_pred
    (``und`` if the text is null or has no letter, or nothing was learned), score (0 to 1: how far
    the winner is ahead of the next language) and bits (its bits per character; null for ``und``).
    Ties go to the first language in order. Repeated rows are judged alike.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(automata)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        for batch in text_slices(batches, "text", SLICE):
            bits, letters_seen = model.entropies(batch.column("text"))
            known = (letters_seen > 0) & bool(model.languages)
            ranked = np.sort(np.column_stack((bits, np.full(len(bits), np.inf), np.full(len(bits), np.inf))), axis=1)
            with np.errstate(invalid="ignore"):
                score = np.where(known, 1 - ranked[:, 0] / ranked[:, 1], 0.0)
            best = np.where(known, bits.argmin(1) if model.languages else 0, len(model.languages))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score, pa.float64()),
                 pa.array(ranked[:, 0], pa.float64(), mask=~known)], ["doc_id", "lang_pred", "score", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double, bits double")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: a third of all, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
