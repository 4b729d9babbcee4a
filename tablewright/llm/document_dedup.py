"""Near-duplicate documents: which documents belong together, which one stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.columns import numbered_names
from tablewright.llm.near_copies import near_copy_groups
from tablewright.sources.scratch import materialize


def document_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when the Jaccard similarity of their ``words``-word
    shingle sets is ``percent`` or more. ``component_id`` is the smallest
    doc_id reachable by links, the document's own included; only the document
    with that id is kept. Documents without words (null or blank text) are
    linked with nothing and kept. Repeated rows each get their row; a null
    doc_id never names a component that holds another id.
    """
    groups = near_copy_groups(documents, ["doc_id"], words=words, percent=percent)
    groups = materialize(groups, "document-groups")
    first = groups.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    # Texts without words have no group: they must not meet in one task.
    alone = groups.filter("group is null").withColumn("smallest", F.col("doc_id"))
    return (groups.join(first, "group").unionByName(alone)
            .select("doc_id", "n_shingles", F.col("smallest").alias("component_id"),
                    F.coalesce(F.col("doc_id") == F.col("smallest"), F.lit(False) | F.col("smallest").isNull()).alias("kept")))


def without_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each group of near copies: the one
    with the smallest doc_id. Columns stay as they are, whatever their names.

    Documents without words are kept. Rows that repeat both doc_id and text
    stay once, and of different texts under one doc_id each is judged by itself.
    """
    own, ids = F.xxhash64("text"), ["doc_id", "text_sum"]
    groups = near_copy_groups(documents.select("doc_id", "text", own.alias("text_sum")), ids, words=words, percent=percent)
    groups = materialize(groups.filter("group is not null").select(*ids, "group"), "document-groups")
    place = F.struct(*ids)
    first = groups.groupBy("group").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first < last")
    drops = (groups.join(first, "group").filter(place != F.col("first"))
             .select(F.col("doc_id").alias("_id"), F.col("text_sum").alias("_sum")))
    names = numbered_names(documents, "doc_id", "text")
    marked = documents.toDF(*names).withColumn("_own", own)
    return (marked.join(drops, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_sum")), "left_anti")
            .dropDuplicates(["doc_id", "_own"]).select(*names).toDF(*documents.columns))
