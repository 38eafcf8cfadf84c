"""From raw documents to packed training sequences, in five stages.

Every stage takes all documents that the one before it returned and gives back
the columns of the documents table, except the last, which returns the pieces of
the packed sequences. Between stages the documents are written and read again,
so a lost executor costs at most one stage.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.jaccard_join import join_similar
from plexus.llm.jobs import table, tokenizer
from plexus.llm.mixing import mix_sources
from plexus.llm.packing import pack_documents
from plexus.llm.personal_data import find_personal_data, redact
from plexus.llm.quality import score_quality
from plexus.session import ship_package, work_dir

LEAST_QUALITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on all labels, finds more likely bad than good.

    Rows with a null id are kept: nothing else could name them.
    """
    bad = score_quality(docs, table(spark, sf_dir, "labels")).where(F.col("score") < LEAST_QUALITY).select("doc_id")
    return docs.join(bad, "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates.

    Rows that repeat an id are one document and stay or go together; rows with a
    null id are kept.
    """
    spare = join_similar(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; null texts stay null."""
    ship_package(spark)
    found = find_personal_data(docs, keep=tuple(c for c in docs.columns if c != "doc_id"))

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
        as_tuples = ([(s["start"], s["end"], s["kind"]) for s in row] for row in spans)
        return pd.Series([redact(text, row) for text, row in zip(texts, as_tuples)], dtype=object)

    changed = F.size("fixed") + F.size("learnt") > 0
    clean = found.where(~changed).select(*docs.columns)
    safe = found.where(changed).withColumn("text", redacted("text", F.concat("fixed", "learnt")))
    return clean.unionByName(safe.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    Rows that repeat an id are taken as often as the most taken of them; rows
    with a null id are left out.
    """
    copies = mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("times"))
    taken = docs.join(copies.withColumnRenamed("doc_id", "taken_id"), F.col("doc_id") == F.col("taken_id"))
    return taken.withColumn("times", F.explode(F.sequence(F.lit(1), "times"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs, path = table(spark, sf_dir, "documents"), work_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
