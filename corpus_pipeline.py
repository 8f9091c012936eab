"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes what the one before it kept and is written as Parquet before the next one
reads it, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm import bpe, decontaminate, pii, quality, simhash
from tableworks.llm.batches import stored_at
from tableworks.llm.vocabulary import tokenizer_file
from tableworks.session import fresh_folder, hadoop_path
from tableworks.tables import read_table


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that aren't ordinary prose."""
    return quality.keep_prose(docs, quality.fit_references(docs, read_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return decontaminate.without_tests(docs, read_table(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_prose),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Of the tables between stages, only the
    last one is left in the shared folder, as the result reads it."""
    docs, before = read_table(spark, folder, "documents"), None
    for name, stage in STAGES[:-1]:
        path = fresh_folder(spark, name.replace(" ", "-"))
        docs = stored_at(stage(spark, docs, folder), path)
        if before is not None:
            files, place = hadoop_path(spark, before)
            files.delete(place, True)
        before = path
    return STAGES[-1][1](spark, docs, folder)
