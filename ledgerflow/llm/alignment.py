"""Aligning the tokens of two tokenizers, and counting which of their ids go together.

A byte-level tokenizer (A) and one with pieces (B) cut the same bytes differently. Each pair of their
tokens that overlaps is a link. The first pass over the documents counts the links of each pair of
ids; the distinct pairs get numbers from a minimal perfect hash function, and their counts are summed
as dense vectors, in a tree. The second pass aligns the documents again and looks its links up.

Neither tokenizer merges a space with what precedes it. So both encode a text stretch by stretch,
each from a space to the next, and a process aligns each distinct stretch once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import piece_table, read_definition
from ledgerflow.llm.known import Growing, HashIndex
from ledgerflow.llm.perfect_hash import PerfectHash, build_perfect_hash
from ledgerflow.llm.words import UNICODE_SPACES, Spans, Texts, gather, text_groups
from ledgerflow.session import work_dir

#: A process starts anew when it holds so many stretches.
MAX_KEPT = 400_000
#: Dense vectors are sent in parts of so many counts.
PART = 1 << 16
#: So many vectors are summed by one task of the tree.
BRANCH = 16
#: A pair of ids as one integer: the id of A times this, plus that of B.
SHIFT = 1 << 16

_kept: dict[str, object] = {}


def stretches(texts: Texts) -> Spans:
    """Cut texts before each space that follows something else than white space."""
    cut = texts.codes == 32
    cut[1:] &= ~texts.among(UNICODE_SPACES)[:-1]
    cut[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
    starts = np.flatnonzero(cut)
    return Spans(texts, starts, np.append(starts[1:], len(texts.codes)) if len(starts) else starts)


@dataclass
class Pieces:
    """An encoder of whole texts with the bytes of its tokens."""

    encode: object
    flat: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, the bytes of their tokens, and the number of ids of each text."""
        found = self.encode(texts)
        ids = np.concatenate([np.array(x, np.int64) for x in found]) if found else np.zeros(0, np.int64)
        return ids, gather(self.flat, self.starts, self.lengths, ids)[0], np.array([len(x) for x in found], np.int64)


def byte_pieces(definition: str) -> Pieces:
    """A byte-level tokenizer. Special tokens within a text are ordinary text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    flat, bounds = piece_table(definition)
    return Pieces(lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], flat, bounds[:-1], np.diff(bounds))


def model_pieces(model: bytes) -> Pieces:
    """A piece tokenizer, which adds a space before a text: the texts given here start with it."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [model.id_to_piece(i) for i in range(model.vocab_size())]
    pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
    lengths = np.array([len(p) for p in pieces], np.int64)
    space = [model.piece_to_id("▁")]  # a space alone ends a text; the model has no tokens for an empty one

    def encode(texts: list[str]) -> list[list[int]]:
        return [ids or space for ids in model.encode([t[1:] for t in texts], num_threads=1)]

    return Pieces(encode, np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(lengths) - lengths, lengths)


class Aligner:
    """Aligns texts and remembers each distinct stretch: its tokens, groups and links, or that it cannot be aligned."""

    def __init__(self, first: Pieces, second: Pieces, named: bool):
        self.first, self.second, self.named = first, second, named
        self.clear()

    def clear(self) -> None:
        self.index = HashIndex()
        #: For each stretch: tokens of A, tokens of B, groups, links; -1 tokens where it cannot be aligned.
        self.sizes = [Growing(np.int64) for _ in range(4)]
        self.pairs, self.names = Growing(np.int64), []
        #: Sums over the links of each stretch, looked up in the counts of all: best ones, counts, and unknown ones.
        self.looked_up = [Growing(np.int64) for _ in range(3)]

    def add(self, chunks: list[list[str]]) -> None:
        """Align stretches that are given in chunks; each chunk is encoded as one text."""
        texts = ["".join(chunk) for chunk in chunks]
        (a, bytes_a, _), (b, bytes_b, _) = self.first(texts), self.second(texts)
        raw = np.frombuffer("".join(texts).encode(), np.uint8)
        if not (np.array_equal(bytes_a, raw) and np.array_equal(bytes_b, raw)):
            if len(chunks) > 1:
                for chunk in chunks:
                    self.add([chunk])
            elif len(chunks[0]) > 1:
                for stretch in chunks[0]:
                    self.add([[stretch]])
            else:
                for size, value in zip(self.sizes, (-1, -1, 0, 0), strict=True):
                    size.append(np.array([value]))
                self.names.append("")
            return
        ends_a, ends_b = np.cumsum(self.first.lengths[a]), np.cumsum(self.second.lengths[b])
        both, cuts = np.intersect1d(ends_a, ends_b, True), np.union1d(ends_a, ends_b)
        # Each part between two cuts lies in one token of either side, and no two parts in the same two.
        self.pairs.append(a[np.searchsorted(ends_a, cuts)] * SHIFT + b[np.searchsorted(ends_b, cuts)])
        ends = np.cumsum([len(s.encode()) for chunk in chunks for s in chunk])
        for size, marks in zip(self.sizes, (ends_a, ends_b, both, cuts), strict=True):
            size.append(np.diff(np.searchsorted(marks, ends, "right"), prepend=0))
        if self.named:
            to_a, to_b = (np.append(0, np.searchsorted(e, both, "right")).tolist() for e in (ends_a, ends_b))
            ids_a, ids_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
            groups = [",".join(ids_a[i:j]) + "|" + ",".join(ids_b[k:m]) for i, j, k, m in zip(to_a, to_a[1:], to_b, to_b[1:], strict=False)]
            bounds = [0, *np.searchsorted(both, ends, "right").tolist()]
            self.names += [";".join(groups[i:j]) for i, j in zip(bounds, bounds[1:], strict=False)]

    def align(self, texts: list[str | None]) -> tuple[Spans, np.ndarray, np.ndarray]:
        """The stretches of some texts, the number of each, and whether each text can be aligned."""
        spans = stretches(Texts([" " + t if t else "" for t in texts]))
        distinct, first, codes = spans.distinct()
        numbers = self.index.find(distinct)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            words = spans.strings(first[new])
            # A stretch that ends in white space is the last of its text, and would merge with a next one.
            loose = np.array([w[-1] in UNICODE_SPACES for w in words])
            new = np.append(new[~loose], new[loose])
            joined, alone = [w for w, x in zip(words, loose, strict=True) if not x], [[w] for w, x in zip(words, loose, strict=True) if x]
            numbers[new] = self.index.add(distinct[new])
            chunks = [joined[i : i + 256] for i in range(0, len(joined), 256)] + alone
            for i in range(0, len(chunks), 64):
                self.add(chunks[i : i + 64])
        numbers = numbers[codes]
        bad = np.bincount(spans.text[self.sizes[0].values[numbers] < 0], minlength=len(texts)) > 0
        return spans, numbers, ~bad & (np.diff(spans.offsets) > 0)


@dataclass
class PairCounts:
    """The counts of all pairs of ids, under the numbers that a perfect hash function gives them."""

    number: PerfectHash
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pair whether it is the best of its id of B, its count, and whether it was never counted."""
        if not len(self.keys):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64), np.ones(len(pairs), np.int64)
        at = self.number(pairs)
        known = self.keys[at] == pairs
        return self.best[at] & known, self.counts[at] * known, ~known


def count_pairs(docs: DataFrame, share: Broadcast, job: str, text: str) -> DataFrame:
    """``pair`` and ``n``, its links in the documents of one task; a pair has a row for each task that met it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = share.value.aligner(f"{job}/count", False)
        met = np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            times = np.repeat(met, aligner.sizes[3].values[: len(met)])
            used = np.flatnonzero(times)
            pairs, at = np.unique(aligner.pairs.values[used], return_inverse=True)
            sums = np.zeros(len(pairs), np.int64)
            np.add.at(sums, at, times[used])
            return pa.record_batch([pa.array(pairs), pa.array(sums)], ["pair", "n"])

        for batch in batches:
            for _, _, texts in text_groups(batch.column(0)):
                if aligner.index.size > MAX_KEPT:
                    yield counted()
                    aligner.clear()
                    met = met[:0]
                spans, numbers, good = aligner.align(texts)
                more = np.bincount(numbers[good[spans.text]], minlength=aligner.index.size)
                more[: len(met)] += met
                met = more
        yield counted()

    return docs.select(F.col(text).cast("string")).mapInArrow(run, "pair long, n long")


def sum_counts(partial: DataFrame, number: PerfectHash) -> PairCounts:
    """Sum the counts of all tasks as dense vectors, in a tree, and mark each pair that is the most frequent of its id of B."""
    size, spark = number.size, partial.sparkSession
    shared = spark.sparkContext.broadcast(number)  # about four bits a pair
    vector = "part int, branch int, keys binary, counts binary"

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        keys, counts = np.zeros(size, np.uint32), np.zeros(size, np.int64)
        for batch in batches:
            pairs, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            at = shared.value(pairs)
            keys[at] = pairs
            np.add.at(counts, at, n)
        branch = TaskContext.get().partitionId() // BRANCH
        for start in range(0, size, PART):
            part = slice(start, start + PART)
            if counts[part].any():
                yield pa.RecordBatch.from_pylist([{"part": start // PART, "branch": branch, "keys": keys[part].tobytes(), "counts": counts[part].tobytes()}],
                                                 pa.schema([("part", pa.int32()), ("branch", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))

    def add(table: pa.Table) -> pa.Table:
        keys = np.maximum.reduce([np.frombuffer(x.as_py(), np.uint32) for x in table["keys"]])
        counts = np.add.reduce([np.frombuffer(x.as_py(), np.int64) for x in table["counts"]])
        return pa.table({"part": table["part"][:1], "branch": pa.array([0], pa.int32()), "keys": [keys.tobytes()], "counts": [counts.tobytes()]})

    summed = partial.select("pair", "n").mapInArrow(spread, vector).groupBy("part", "branch").applyInArrow(add, vector).groupBy("part").applyInArrow(add, vector)
    # Twelve bytes for each pair of ids that occurs: as many as the vocabularies allow, whatever the corpus.
    rows = sorted(summed.toArrow().to_pylist(), key=lambda r: r["part"])
    keys = np.frombuffer(b"".join(r["keys"] for r in rows), np.uint32)
    counts = np.frombuffer(b"".join(r["counts"] for r in rows), np.int64)
    most = np.zeros(SHIFT, np.int64)
    np.maximum.at(most, keys % SHIFT, counts)
    return PairCounts(number, keys, counts, counts == most[keys % SHIFT])


@dataclass
class Tokenizers:
    """The definitions of both tokenizers, sent to the tasks; their size depends on the vocabularies only."""

    definition: str
    model: bytes

    def aligner(self, job: str, named: bool) -> Aligner:
        """The aligner of this Python process: later tasks of a job go on with the stretches that earlier ones have met."""
        if _kept.get("job") != job:
            _kept.update(job=job, aligner=Aligner(byte_pieces(self.definition), model_pieces(self.model), named))
        return _kept["aligner"]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers go together in every whole text.

    ``n_a`` and ``n_b`` tokens fall into ``n_groups`` where both end, and ``n_links`` pairs of them
    overlap. ``count_sum`` adds up how often the ids of each link are linked in all documents, and
    ``n_best`` counts the links whose ids are the most frequent pair of their id of B, ties included.
    ``groups`` is the text ``a1,a2|b1;a3|b2,b3``. A missing or empty text, and one whose bytes the tokens do not give
    back, has no tokens. Repeated rows stay and count.
    """
    spark = docs.sparkSession
    with open(piece_model, "rb") as file:
        share = spark.sparkContext.broadcast(Tokenizers(read_definition(byte_tokenizer), file.read()))
    path = work_dir(spark, "token_pairs")
    count_pairs(docs, share, path, text).write.parquet(path)
    partial = spark.read.parquet(path)
    table = spark.sparkContext.broadcast(sum_counts(partial, build_perfect_hash(partial, "pair")))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, counts = share.value.aligner(f"{path}/look up", True), table.value
        for batch in batches:
            for start, end, texts in text_groups(batch.column(1)):
                if aligner.index.size > MAX_KEPT:
                    aligner.clear()
                known, links = aligner.index.size, aligner.pairs.size
                spans, numbers, good = aligner.align(texts)
                looked_up = counts.find(aligner.pairs.values[links:])
                ends = np.cumsum(aligner.sizes[3].values[known:])
                for sums, values in zip(aligner.looked_up, looked_up, strict=True):
                    sums.append(np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ends], prepend=0))
                columns = []
                for values in [*aligner.sizes, *aligner.looked_up]:
                    total = np.append(0, np.cumsum(values.values[numbers]))[spans.offsets]
                    columns.append(np.where(good, np.diff(total), 0))
                # Only texts that cannot be aligned hold links that the first pass did not count.
                if columns.pop().any():
                    raise ValueError("the documents have changed since their links were counted")
                each, cuts = numbers.tolist(), spans.offsets.tolist()
                groups = [";".join([aligner.names[i] for i in each[a:b]]) if g else "" for a, b, g in zip(cuts, cuts[1:], good.tolist(), strict=False)]
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                yield pa.record_batch([batch.column(0).slice(start, end - start), *map(pa.array, columns), pa.array(digests, pa.string())], [key, *names, "groups_sha256"])

    schema = ", ".join([f"`{key}` {docs.schema[key].dataType.simpleString()}", *[f"{n} long" for n in names], "groups_sha256 string"])
    return docs.select(key, F.col(text).cast("string")).mapInArrow(run, schema)
