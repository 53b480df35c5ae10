"""Encoding texts with a byte-pair tokenizer through a table of distinct words, and decoding ids through a table of pieces.

Most of a corpus repeats the same words, and a tokenizer never merges across the white space before
a word. So the words are split and counted by Spark, each frequent distinct word is encoded once, and
its ids are put back at each of its positions. The table sent to the tasks is bounded by
``max_words``; a rarer word is encoded once by each Python process that meets it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ledgerflow.llm.known import Growing, HashIndex
from ledgerflow.llm.words import Texts, gather, text_groups
from ledgerflow.session import work_dir

#: Longer words are left out of the shared table, so that its size in bytes is bounded as well.
MAX_WORD_CHARS = 48
#: A Python process forgets the rare words that it has encoded when it holds so many.
MAX_KEPT_WORDS = 250_000

_loaded: dict[int, object] = {}
_encoder: dict[str, object] = {}


def load_tokenizer(definition: str):
    """The tokenizer of a JSON definition, without truncation or padding, made once in each Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    key = hash(definition)
    if key not in _loaded:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _loaded[key] = tokenizer
    return _loaded[key]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def share_definition(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file to the tasks. Its size depends on the vocabulary only, never on the corpus."""
    return spark.sparkContext.broadcast(read_definition(path))


class WordEncoder:
    """Encodes texts word by word and remembers the ids of each distinct word."""

    def __init__(self, tokenizer, shared: tuple[np.ndarray, ...] | None = None, kept: int = MAX_KEPT_WORDS):
        self.tokenizer, self.shared, self.kept = tokenizer, shared, kept
        special = [(token.content, i) for i, token in tokenizer.get_added_tokens_decoder().items() if token.special]
        self.separator, self.separator_id = special[0] if special else (None, None)
        self.clear()

    def clear(self) -> None:
        """Forget all words but the shared ones."""
        self.index = HashIndex()
        self.starts, self.lengths, self.ids = Growing(np.int64), Growing(np.int64), Growing(np.int32)
        if self.shared:
            self.index.add(self.shared[0])
            for values, shared in zip((self.starts, self.lengths, self.ids), self.shared[1:], strict=True):
                values.append(shared)
        self.room = self.index.size + self.kept

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words in a row and the number of each."""
        if self.separator is None or any(self.separator in word for word in words):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(found), np.int32), np.array([len(x) for x in found], np.int64)
        # A special token parts a text before anything else is done to it, and one long text takes half the time of many short ones.
        joined = [self.separator.join([*words[i : i + 256], ""]) for i in range(0, len(words), 256)]
        encoded = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.int32) for x in encoded]) if encoded else np.zeros(0, np.int32)
        ends = np.flatnonzero(ids == self.separator_id)
        return ids[ids != self.separator_id], np.diff(ends, prepend=-1) - 1

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text."""
        if self.index.size > self.room:
            self.clear()
        spans = Texts(texts).spaced_words()
        distinct, first, codes = spans.distinct()
        numbers = self.index.find(distinct)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = self.index.add(distinct[new])
            ids, lengths = self.encode_words(spans.strings(first[new]))
            self.starts.append(self.ids.size + np.cumsum(lengths) - lengths)
            self.lengths.append(lengths)
            self.ids.append(ids)
        ids, ends = gather(self.ids.values, self.starts.values, self.lengths.values, numbers[codes])
        return ids, np.append(0, ends)[spans.offsets]


def task_encoder(definition: Broadcast, known: Broadcast | None = None, kept: int = MAX_KEPT_WORDS) -> WordEncoder:
    """The encoder of this Python process: later tasks of the same job go on with the words that earlier ones have met."""
    key = (hash(definition.value), known and known.value[0].tobytes()[:64])
    if _encoder.get("key") != key:
        _encoder.update(key=key, encoder=WordEncoder(load_tokenizer(definition.value), known and known.value, kept))
    return _encoder["encoder"]


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (with the white space before it) and ``n``, its occurrences in all whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in text_groups(batch.column(0)):
                spans = Texts(texts).spaced_words()
                _, first, codes = spans.distinct()
                words = pa.array(spans.strings(first), pa.string())
                yield pa.record_batch([words, pa.array(np.bincount(codes, minlength=len(first)), pa.int64())], ["word", "n"])

    return docs.select(F.col(text).cast("string")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def encode_words(words: DataFrame, definition: Broadcast) -> DataFrame:
    """Add ``ids`` to a table of distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(load_tokenizer(definition.value))
        for batch in batches:
            ids, lengths = encoder.encode_words(batch.column("word").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.record_batch([batch.column("word"), lists], ["word", "ids"])

    return words.select("word").mapInArrow(run, "word string, ids array<int>")


def shared_words(docs: DataFrame, definition: Broadcast, text: str, max_words: int) -> tuple[np.ndarray, ...]:
    """The most frequent distinct words with their ids: at most ``max_words``, each of at most MAX_WORD_CHARS characters."""
    spark = docs.sparkSession
    path = work_dir(spark, "distinct_words")
    count_words(docs, text).filter((F.col("n") > 1) & (F.length("word") <= MAX_WORD_CHARS)).write.parquet(path)
    words = spark.read.parquet(path)
    least = (
        words.groupBy(F.least("n", F.lit(max_words)).alias("n")).agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    )
    fits = least[least["words"].cumsum() <= max_words]["n"]
    table = encode_words(words.filter(F.col("n") >= int(fits.min() if len(fits) else max_words + 1)), definition).toArrow()
    hashes = Texts(table.column("word").to_pylist()).whole().hashes
    order = np.argsort(hashes)
    lists = table.column("ids").combine_chunks().take(pa.array(order))
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return hashes[order], np.cumsum(lengths) - lengths, lengths, lists.flatten().to_numpy(zero_copy_only=False).astype(np.int32)


def encode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", max_words: int = 262_144) -> DataFrame:
    """``key`` and ``ids`` (array of int) of every whole text, as the tokenizer file ``tokenizer`` encodes it.

    A missing text has no ids, like an empty one. Special tokens within a text become their own ids;
    none are added. Repeated rows stay. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    definition = share_definition(spark, tokenizer)
    known = spark.sparkContext.broadcast(shared_words(docs, definition, text, max_words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(definition, known)
        for batch in batches:
            for start, end, texts in text_groups(batch.column(1)):
                ids, bounds = encoder.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch([batch.column(0).slice(start, end - start), lists], [key, "ids"])

    schema = StructType([docs.schema[key], StructField("ids", ArrayType(IntegerType()))])
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, schema)


def piece_table(definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each id of a byte-level vocabulary in a row, and their offsets; the last, empty piece stands for unknown ids."""
    tokenizer = load_tokenizer(definition)
    # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    as_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    pieces = []
    for i in range(max(tokenizer.get_vocab().values()) + 1):
        piece = tokenizer.id_to_token(i) or ""
        pieces.append(bytes(as_byte[c] for c in piece) if all(c in as_byte for c in piece) else piece.encode())
    pieces.append(b"")
    return np.frombuffer(b"".join(pieces), np.uint8), np.append(0, np.cumsum([len(p) for p in pieces], dtype=np.int64))


def decode(encoded: DataFrame, tokenizer: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and ``text``: the pieces of all ids joined, special tokens included.

    ``tokenizer`` is the file of a byte-level tokenizer. Ids that it lacks and missing lists add
    nothing; bytes that are not UTF-8 become U+FFFD.
    """
    spark = encoded.sparkSession
    pieces = spark.sparkContext.broadcast(piece_table(read_definition(tokenizer)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, offsets = pieces.value
        for batch in batches:
            lists = batch.column(1)
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            wanted = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            at, size = 0, 250_000
            cuts = np.append(0, np.cumsum(lengths, dtype=np.int64))
            while at < len(lengths):
                end = max(at + 1, int(np.searchsorted(cuts, cuts[at] + size, "right")) - 1)
                some = wanted[cuts[at] : cuts[end]]
                found, ends = gather(flat, offsets[:-1], np.diff(offsets), np.where((some >= 0) & (some < len(offsets) - 2), some, len(offsets) - 2))
                bounds = np.append(0, ends)[cuts[at : end + 1] - cuts[at]]
                raw = found.tobytes()
                texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                yield pa.record_batch([batch.column(0).slice(at, end - at), pa.array(texts, pa.string())], [key, "text"])
                at = end

    schema = StructType([encoded.schema[key], StructField("text", StringType())])
    return encoded.select(key, ids).mapInArrow(run, schema)
