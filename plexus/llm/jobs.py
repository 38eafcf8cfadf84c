"""Jobs over a folder of tables: each applies one operator to a whole table.

They return digests (checksums, counts, places) of what the operators produce,
so that results can be compared and audited without moving the texts again.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.collocations import collocations
from plexus.llm.embedding_links import link_embeddings
from plexus.llm.jaccard_join import join_similar
from plexus.llm.languages import identify_languages
from plexus.llm.licenses import scan_licences
from plexus.llm.mixing import mix_sources
from plexus.llm.packing import pack_documents
from plexus.llm.personal_data import KINDS, find_personal_data
from plexus.llm.quality import score_quality
from plexus.llm.sharding import shard_of, shuffle_into_shards
from plexus.llm.token_counts import count_tokens

SHARDS = 40
TOKEN_LIMIT = 1024
GOOD = 0.7


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, by default from the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    packed = pack_documents(table(spark, sf_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards; also where each would go with one shard more."""
    written = shuffle_into_shards(table(spark, sf_dir, "documents"), SHARDS)
    raw = F.coalesce(F.col("record.text"), F.lit("")).cast("binary")
    return written.select(
        "record.doc_id",
        (F.octet_length(raw) + 16).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("record.doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they are more than 1024."""
    counts = count_tokens(table(spark, sf_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every paragraph of a document that names its licence, with the licence's family."""
    return scan_licences(table(spark, sf_dir, "documents"))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate embeddings (cosine of 0.9 or more); one of each component is kept."""
    linked = link_embeddings(table(spark, sf_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of the sources by weights 5, 2, 1 takes from each document."""
    mixed = mix_sources(table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "rate", "copies")


def held_out(id_: Column) -> Column:
    """A fixed quarter of the documents, whose labels serve evaluation only."""
    return F.crc32(id_.cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out quarter."""
    labels = table(spark, sf_dir, "labels")
    scores = score_quality(table(spark, sf_dir, "documents"), labels, ~held_out(F.col("doc_id")))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of fixed formats, and all spans."""
    found = find_personal_data(table(spark, sf_dir, "documents"))
    order = lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0)
    merged = F.when(F.size("learnt") == 0, F.col("fixed")).otherwise(F.array_sort(F.concat("fixed", "learnt"), order))
    return found.select(
        "doc_id",
        *(count_kind("fixed", kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(span_text(F.col("fixed")), 256).alias("base_sha256"),
        span_text(merged).alias("spans"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate documents: links by five-word shingles and the class that they form."""
    return join_similar(table(spark, sf_dir, "documents"))


def frequent_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(table(spark, sf_dir, "documents")).withColumnRenamed("f", "a")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main language of every document, learnt from two thirds of those with a known one."""
    evaluated = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_languages(table(spark, sf_dir, "documents"), ~evaluated)
    return found.select("doc_id", evaluated.alias("held_out"), "lang_pred", "score")
