"""The corpus jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.document_dedup import document_components
from tablewright.llm.graph_search import nearest_neighbours
from tablewright.llm.language_profiles import identify_languages, learn_languages
from tablewright.llm.license_rules import CERTAINTY
from tablewright.llm.license_scan import scan_licenses
from tablewright.llm.mixing import mix_sources
from tablewright.llm.packing import pack_documents
from tablewright.llm.quality_model import fit_quality, score_quality
from tablewright.llm.repeated_paragraphs import repeated_paragraphs
from tablewright.llm.repeated_substrings import without_repeated_substrings
from tablewright.llm.source_divergence import source_divergence
from tablewright.llm.target_resampling import draw_ranks, weigh_documents
from tablewright.llm.url_rules import judge_urls
from tablewright.llm.vector_dedup import vector_components
from tablewright.sources.tables import read_table

# Weights of the sources in a mix, in turn by name.
SOURCE_WEIGHTS = [1, 2, 3]

# Which parts of the web may be used: host, beginning of the path, verdict.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Phrases that always count as a licence statement.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> Column:
    """Documents that models never learn from: a fixed quarter by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out())
    weights = fit_quality(documents, labels, "quality")
    return score_quality(documents, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def paragraph_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that has a like elsewhere, and which occurrence stays."""
    return repeated_paragraphs(read_table(spark, tables_dir, "documents"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among the documents, on shingles of four words."""
    return document_components(read_table(spark, tables_dir, "documents"), words=4)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the declared languages that are not held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    prototypes = learn_languages(documents.filter(~held_out()))
    return identify_languages(documents.select("doc_id", "text"), prototypes, with_text=False).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def substring_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    return without_repeated_substrings(read_table(spark, tables_dir, "documents")).drop("kept")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, weighted 1, 2, 3 in turn."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the site rules allow or block each page."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of up to 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file()).drop("ids")


def vector_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among the embeddings, at a cosine of 0.95 or more."""
    return vector_components(read_table(spark, tables_dir, "embeddings"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which quarter of the documents to draw so that their wording comes near the benchmark's."""
    weighed = weigh_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                              read_table(spark, tables_dir, "benchmark"), with_text=False)
    return draw_ranks(weighed).select("doc_id", "n_features", "weight", "score", "rank")


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names, and where the fixed phrases among them stand."""
    found = scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"), LICENSE_PHRASES, with_text=False)
    phrases = F.filter("detections", lambda d: d["kind"] == "phrase")
    certainty = F.create_map(*[F.lit(v) for pair in CERTAINTY.items() for v in pair])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(phrases["first_word"]).alias("first_word"),
        F.array_max(phrases["first_word"]).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: certainty[d["kind"]])), F.lit(0.0)).alias("score"))


def source_wording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in wording, and by which terms."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
