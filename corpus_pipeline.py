"""Turn raw documents into training sequences, stage by stage.

Each stage reads what the one before it kept, written as Parquet below ``spark.checkpoint.dir``, so a
lost executor costs at most the stage at work. All but the last return the columns of their input. The
first also gives every row a key, by which later stages tell rows apart whose ids are NULL or repeat.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.documents import number_rows, read_documents, with_row_key
from marketlens.llm.jaccard_join import similar_groups
from marketlens.llm.line_quality import keep_good_documents
from marketlens.llm.packing import pack_documents
from marketlens.llm.secrets import redact_secrets
from marketlens.llm.toxicity import read_labels, score_toxicity, train
from marketlens.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop junk and depleted documents, and boilerplate lines from the others."""
    return number_rows(keep_good_documents(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as learned from the labelled ones."""
    model = train(docs, read_labels(spark, folder))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(*[f"`{c}`" for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies.

    A document without an id is kept only if no other document of its group has one.
    """
    keyed, key = with_row_key(docs)
    groups = similar_groups(keyed.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("row"))
    first = keyed.select(key, "doc_id").join(groups, key).groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(first.select(F.col("first.row").alias(key)), key, "left_semi").select(*[f"`{c}`" for c in docs.columns])


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in texts by their kind."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the texts and cut them into sequences for training."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder`` and return the training sequences."""
    docs, base = read_documents(spark, folder), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
