"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; its output is written as Parquet and
read again by the next one. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiflow.llm.contamination import drop_contaminated
from kpiflow.llm.mixing import mix_documents
from kpiflow.llm.quality import keep_good_documents
from kpiflow.llm.sharding import shard_documents
from kpiflow.llm.similar import keep_one_of_each_group
from kpiflow.session import fresh_folder

STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_documents),
    ("shards", shard_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table documents; returns the sharded documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
