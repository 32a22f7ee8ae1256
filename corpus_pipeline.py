"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, root), where ``root`` is the folder of the tables, and works on
all that the stage before it kept. ``run`` writes each result below the session's shared
checkpoint folder and reads it again, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.llm.bpe import WORD_TOKENIZER, encode_documents, load_tokenizer
from dinerlens.llm.decontaminate import drop_contaminated
from dinerlens.llm.overlap import keep_one_per_group
from dinerlens.llm.quality import keep_good
from dinerlens.llm.secrets import fit_network, redact
from dinerlens.llm.tables import read_table
from dinerlens.sources.storage import shared_root, write_snapshot


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return keep_good(docs, read_table(spark, root, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles overlap by 80% or more."""
    return keep_one_per_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    clean = redact(docs, fit_network(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document; TOKENIZER_DIR names the folder of the tokenizer."""
    return encode_documents(docs, load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scans", hide_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``: doc_id and token_ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = f"{shared_root(spark)}/corpus/{name.replace(' ', '-')}"
        docs = spark.read.parquet(write_snapshot(stage(spark, docs, sf_dir), folder))
    return docs
