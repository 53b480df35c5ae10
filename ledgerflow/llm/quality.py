"""Quality rules as a cascade: the rules that reject most for their cost come first, and later ones see only what is left."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ledgerflow.llm.words import Texts, groups

SYMBOLS = "#*$%&|<>"
WINDOW = 8


@lru_cache(maxsize=2)
def case_table(upper: bool) -> np.ndarray:
    """Capital (or small) letters below U+3000; the last entry stands for all higher code points."""
    return np.array([(c.isupper() if upper else c.islower()) for c in map(chr, range(0x3000))] + [False])


class Measured:
    """Figures of some texts, each computed when a rule first asks for it."""

    def __init__(self, texts: list[str | None]):
        self.source = texts

    @cached_property
    def texts(self) -> Texts:
        return Texts(self.source)

    @cached_property
    def words(self):
        return self.texts.words()

    def total(self, marks: np.ndarray) -> np.ndarray:
        """The marked characters of each text."""
        return np.diff(np.append(0, np.cumsum(marks))[self.texts.bounds])

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words.offsets)

    @cached_property
    def word_chars(self) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(self.words.ends - self.words.starts))[self.words.offsets])

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.total(self.texts.among(SYMBOLS))

    def _case(self, upper: bool) -> np.ndarray:
        table = case_table(upper)
        return self.total(table[np.minimum(self.texts.codes, len(table) - 1)])

    @cached_property
    def capitals(self) -> np.ndarray:
        return self._case(True)

    @cached_property
    def small_letters(self) -> np.ndarray:
        return self._case(False)

    @cached_property
    def n_echoes(self) -> np.ndarray:
        """Words equal to the word before them."""
        hashes, text = self.words.hashes, self.words.text
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        return np.diff(np.append(0, np.cumsum(same))[self.words.offsets])

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Texts of the lines with a word, and which of these repeat an earlier line of their text."""
        lines = self.texts.lines()
        filled = np.searchsorted(self.words.starts, lines.ends) > np.searchsorted(self.words.starts, lines.starts)
        # An empty line starts where the next text does, so lines are dealt to texts by their number.
        feeds = self.total(self.texts.codes == 10) + 1
        text = np.repeat(np.arange(len(self.source)), feeds)[filled]
        return text, pd.DataFrame({"text": text, "line": lines.hashes[filled]}).duplicated().to_numpy()

    @cached_property
    def n_lines(self) -> np.ndarray:
        return np.bincount(self._lines[0], minlength=len(self.source))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        text, repeated = self._lines
        return np.bincount(text[repeated], minlength=len(self.source))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words in any window of WINDOW words that the text holds twice or more."""
        hashes, firsts = self.words.runs(WINDOW)
        repeated = pd.DataFrame({"text": self.words.text[firsts], "run": hashes}).duplicated(keep=False).to_numpy()
        change = np.zeros(len(self.words) + WINDOW + 1, np.int64)
        np.add.at(change, firsts[repeated], 1)
        np.add.at(change, firsts[repeated] + WINDOW, -1)
        covered = np.cumsum(change)[: len(self.words)] > 0
        return np.diff(np.append(0, np.cumsum(covered))[self.words.offsets])


@dataclass(frozen=True)
class Rule:
    """``rejects`` marks the texts that break the rule."""

    name: str
    rejects: Callable[[Measured], np.ndarray]


#: Texts that are too short or mostly repeat themselves.
BASE_RULES = [
    Rule("short", lambda x: x.n_words < 20),
    Rule("repeated_passages", lambda x: 100 * x.n_repeat_words > 30 * x.n_words),
]
#: Mark-up residue, shouting, boilerplate lines, and words that are no words.
STYLE_RULES = [
    Rule("symbols", lambda x: 10 * x.n_symbols > 3 * x.n_words),
    Rule("capitals", lambda x: x.capitals > x.small_letters),
    Rule("repeated_lines", lambda x: 10 * x.n_dup_lines > 5 * x.n_lines),
    Rule("echoes", lambda x: 10 * x.n_echoes > 4 * x.n_words),
    Rule("word_length", lambda x: (x.word_chars < 2 * x.n_words) | (x.word_chars > 20 * x.n_words)),
]
RULES = BASE_RULES + STYLE_RULES


def order_rules(docs: DataFrame, rules: list[Rule], text: str = "text", sample_rows: int = 2000, seed: int = 7) -> list[Rule]:
    """The rules by rejected texts per second, most first, as measured on about ``sample_rows`` rows.

    The order changes only how long a run takes, never which texts pass.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, out = batch.column(0).to_pylist(), []
            for number, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = int(rule.rejects(Measured(texts)).sum())
                out.append({"rule": number, "seconds": time.perf_counter() - began, "rejected": rejected})
            yield pa.RecordBatch.from_pylist(out)

    rows = docs.count()
    if not rows:
        return list(rules)
    sample = docs.select(F.col(text).cast("string")).sample(min(1.0, sample_rows / rows), seed)
    measured = sample.mapInArrow(run, "rule long, seconds double, rejected long").groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
    gain = {x.rule: x.rejected / max(x.seconds, 1e-9) for x in measured.collect()}  # one row for each rule
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0), i))]


def passing(texts: list[str | None], rules: list[Rule]) -> np.ndarray:
    """Which texts pass all rules; each rule looks only at those that the rules before it let pass."""
    left = np.arange(len(texts))
    for rule in rules:
        if len(left):
            left = left[~rule.rejects(Measured([texts[i] for i in left]))]
    kept = np.zeros(len(texts), bool)
    kept[left] = True
    return kept


def filter_quality(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose whole text passes every rule.

    A missing or empty text has no words and so is too short. Repeated rows are judged alike.
    """
    ordered = order_rules(docs, rules, text)
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            kept = [passing(texts[start:end], ordered) for start, end in groups(texts)]
            yield batch.filter(pa.array(np.concatenate(kept) if kept else np.zeros(0, bool)))

    return docs.mapInArrow(run, docs.schema)


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the figures behind the base rules, ``base_failed``, and ``kept``: whether all rules pass.

    A missing text has no words. Texts that fail a base rule are not put to the others.
    """
    ordered = order_rules(docs, STYLE_RULES, text)
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in groups(texts):
                some = texts[start:end]
                measured = Measured(some)
                failed = np.logical_or.reduce([rule.rejects(measured) for rule in BASE_RULES])
                kept = ~failed
                kept[kept] = passing([some[i] for i in np.flatnonzero(kept)], ordered)
                columns = [pa.array(getattr(measured, name).astype(np.int64)) for name in figures]
                yield pa.record_batch([batch.column(0).slice(start, end - start), *columns, pa.array(failed), pa.array(kept)], [key, *figures, "base_failed", "kept"])

    schema = StructType([docs.schema[key], *[StructField(x, LongType()) for x in figures], StructField("base_failed", BooleanType()), StructField("kept", BooleanType())])
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, schema)
