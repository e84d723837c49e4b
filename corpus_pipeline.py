"""From raw documents to training files, one stage after the other.

Every stage reads what the stage before it kept, as Parquet in the shared work
folder. All but the last return documents with their columns unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.decontamination import decontaminate
from hearth.llm.mixing import mix
from hearth.llm.quality import good_documents
from hearth.llm.simhash import simhash_groups
from hearth.llm.tables import written
from hearth.llm.token_files import token_file_digests


def quality_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier accepts."""
    return good_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))


def simhash_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, then
    text hash. Documents without an id come last."""
    keyed = docs.withColumn("row_key", F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id",
                                                F.xxhash64("text").alias("text_hash")))
    kept = simhash_groups(keyed, "row_key").where("row_key = component_id").select("row_key")
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).drop("row_key")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passages of the benchmark worth mentioning."""
    return decontaminate(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mix(docs)


def token_output(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the documents, and where each document's ids lie in them."""
    return token_file_digests(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("SimHash near-dedup", simhash_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("mixing to target weights", source_mixing),
    ("token files", token_output),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``; returns the last one's result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, root), "stage")
    return docs
