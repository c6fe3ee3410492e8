"""From raw documents to token sequences in training order.

Each stage takes the documents that the one before it kept, and its result is written
before the next one reads it. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldsheet.llm.language import keep_identified
from fieldsheet.llm.mixing import repeat_to_targets
from fieldsheet.llm.phrase_index import drop_leaked
from fieldsheet.llm.simhash import keep_first_copies
from fieldsheet.llm.token_order import write_training_tokens
from fieldsheet.session import materialize
from fieldsheet.sources import read_table

STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_first_copies),
    ("benchmark_leaks", drop_leaked),
    ("source_mix", repeat_to_targets),
    ("training_tokens", write_training_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the token sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
