"""Jobs over a folder of Parquet tables: each reads whole tables and returns an operator's result as short rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import alignment, bpe, exact, filter_audit, licenses, mixing, near, quality, secrets, shards, token_files, toxicity
from ledgerflow.llm.fitting import labelled_sample
from ledgerflow.session import work_dir

SHARDS = 24
#: Wanted shares of all tokens by what the labels say of a document.
TARGETS = {"good": 0.9, "poor": 0.09, "toxic": 0.01}
TOXIC_FROM = 0.3
#: The labelled texts that the classifiers learn from, at most so many, or so many of each label.
DOMAIN_TEXTS = 6000
TOXIC_TEXTS = {1: 1000, 0: 1500}
END_OF_TEXT = 1


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out() -> Column:
    """A quarter of the ids, by their hash."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4) == 2


def labelled(spark: SparkSession, folder: str, column: str, most: int | dict, learn_all: bool = True) -> DataFrame:
    """Texts with their label ``toxic`` or ``domain``, at most ``most`` of each, all or without those that are held out.

    The domain of a document is what its labels make of it: toxic, poor or good.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumn("domain", domain)
    return labelled_sample(documents(spark, folder), labels if learn_all else labels.filter(~held_out()), column, most)


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokens of every text and digests of its ids and of the text decoded from them."""
    # The ids are written in between, so that a core needs the memory of one Python process and not of two.
    path = work_dir(docs.sparkSession, "token_ids")
    bpe.encode(docs, tokenizer).write.parquet(path)
    ids_digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    encoded = docs.sparkSession.read.parquet(path).withColumn("doc_id", F.struct("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest.alias("ids_sha256")))
    return bpe.decode(encoded, tokenizer).select("doc_id.*", F.sha2("text", 256).alias("decoded_sha256"))


def tokenized_texts(spark: SparkSession, folder: str) -> DataFrame:
    return encode_and_decode(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every text, by kind and as ``kind:start:end``."""
    found = secrets.find_secrets(documents(spark, folder))
    kinds = F.array(*map(F.lit, secrets.KINDS))

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{secrets.KINDS[kind]}")

    return found.select("doc_id", *map(count, range(3)), F.sha2(joined("known"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.judge_quality(documents(spark, folder))


def mix_documents(docs: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is wanted, so that good, poor and toxic text get their shares."""
    return mixing.mix(docs, mixing.fit_domains(labelled(spark, folder, "domain", DOMAIN_TEXTS)), TARGETS)


def mostly_clean(docs: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is wanted, so that toxic text has at most its target share and all other text stays."""
    network = toxicity.fit_toxicity(labelled(spark, folder, "toxic", TOXIC_TEXTS))
    return mixing.mix(docs, mixing.ToxicShare(network), {"toxic": TARGETS["toxic"]}, ceilings=True)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return mix_documents(documents(spark, folder), spark, folder)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and those that its lines name."""
    return licenses.find_licenses(documents(spark, folder), licenses.known_licenses(spark))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the ids is held out of training."""
    network = toxicity.fit_toxicity(labelled(spark, folder, "toxic", TOXIC_TEXTS, False))
    scored = toxicity.score_toxicity(documents(spark, folder), network)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and return where each document is and a checksum of its ids."""
    files = work_dir(spark, "token_files")
    token_files.write_token_files(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), files, END_OF_TEXT)
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts: the newer half of the documents against a snapshot of the older half, and within each."""
    return exact.find_copies(*exact.halves(documents(spark, folder)))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near duplicates among all documents."""
    return near.near_copies(documents(spark, folder))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards in random order and return where each of them is."""
    written = shards.write_shards(documents(spark, folder), work_dir(spark, "shards"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each of their orders, per language."""
    return filter_audit.audit_filters(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer go together in every document."""
    return alignment.align_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
