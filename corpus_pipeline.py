"""From raw documents to packed training sequences, one stored table after the other."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stellate.llm.jaccard_join import one_of_each
from stellate.llm.mixing import mixed_documents
from stellate.llm.packing import pack_documents
from stellate.llm.quality import good_documents
from stellate.llm.toxicity import without_toxic
from stellate.session import ensure_checkpoint_dir
from stellate.sources.tables import read_table, write_and_read

# Each function takes (spark, docs, folder). All but the last return documents; folder holds the labels to learn from.
STAGES = [
    ("toxicity", without_toxic),
    ("quality", good_documents),
    ("near_duplicates", one_of_each),
    ("mixing", mixed_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's table is written to the shared folder."""
    root = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, folder), f"{root}/{name}")
    return docs
