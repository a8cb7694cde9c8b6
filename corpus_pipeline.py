"""A training corpus from raw documents, in five stages.

Each stage takes the documents that its predecessor kept, read back from Parquet,
and returns those it keeps.  The stages are:

* toxicity: texts that score as toxic go, disguised insults included;
* near_duplicates: of each group of near-copies one document stays;
* decontamination: documents that hold benchmark passages go;
* mixing: documents are written in an order that keeps the weights of their
  sources at any point;
* sharding: every document gets a shard that follows from its id, and a slot in it
  that keeps the mixed order.

Null texts count as empty, documents without an id are judged like any others, and repeated
rows are near-copies of which one stays.  An empty table gives an empty corpus.  Further
columns of the documents stay as they are, whatever they are called; only ``shard``, ``slot``
and ``grown_shard`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import decontaminate, fair_mixing, jump_sharding, simhash, toxicity
from lakeward.llm.columns import stored
from lakeward.sources.tables import read_table

SHARDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.5; all labels of the corpus teach the model."""
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are at most three bits apart."""
    return simhash.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontaminate.without_contamination(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, sorted by their place in the mix of sources."""
    packed = docs.select("source", F.struct(*docs.columns).alias("document"))
    return fair_mixing.mix(packed).orderBy("position").select("document.*")


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with shard and slot; slots follow the order in which ``docs`` was written."""
    return jump_sharding.assign_shards(docs, SHARDS, bucket=F.col("_metadata.file_name"), order=[F.col("_metadata.row_index")])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
