"""A corpus from raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each function takes (spark, docs,
tables_dir), works on all documents the stage before it kept, and returns a
table with the columns of ``documents``; the last returns packed sequences.
``run`` writes every stage's result as Parquet under ``spark.checkpoint.dir``
and reads it again as the next one's input, so a lost executor costs no more
than its own part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.columns import numbered_names
from tablewright.llm.document_dedup import without_copies
from tablewright.llm.jobs import SOURCE_WEIGHTS, tokenizer_file
from tablewright.llm.language_profiles import UNKNOWN, identify_languages, learn_languages
from tablewright.llm.mixing import mixed_documents
from tablewright.llm.packing import pack_documents
from tablewright.llm.repeated_paragraphs import without_repeats
from tablewright.sources.scratch import materialize
from tablewright.sources.tables import read_table

# Cosine below which a text is like no language that the corpus declares: for a
# text of few words, more for each different word, and the most that is asked.
# Short texts of a declared language are less like it than long ones are.
LEAST_LIKENESS = 0.05
LIKENESS_PER_WORD = 0.002
FULL_LIKENESS = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the documents declare."""
    names = numbered_names(docs, "doc_id", "lang", "text")
    plain = docs.toDF(*names)
    judged = identify_languages(plain, learn_languages(plain))
    different = F.size(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")))
    # Words are only counted where the answer hangs on them.
    like = (F.col("score") >= FULL_LIKENESS) | (F.col("score") >= LEAST_LIKENESS + LIKENESS_PER_WORD * different)
    return judged.filter((F.col("lang_pred") != UNKNOWN) & like).select(*names).toDF(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long passages that an earlier place has as well."""
    return without_repeats(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("languages", keep_known_languages),
    ("near_copies", keep_one_copy),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
