"""Prepare a text corpus for training, stage by stage.

Every stage takes all documents that the one before kept and returns a
DataFrame with the same columns; the last one adds how often to use each
document.  ``run`` writes every stage's result to the shared checkpoint folder,
so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm import decontaminate, mixing, quality, set_join, suffix_sort
from quarry.stored import discard, drop_shuffles, stored


def _with_text(result: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The columns of the documents again, with a new text and its length."""
    new = {"text": text.alias("text"), "n_chars": F.char_length(text).cast("long").alias("n_chars")}
    return result.select(*[new.get(c, F.col(f"row.`{c}`")) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that their nearest labelled neighbours vote down."""
    drop_shuffles(spark)  # earlier jobs' plans would fill the driver beside the classifier
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    texts = spark.read.parquet(f"{folder}/documents.parquet")
    return quality.drop_low_quality(docs, quality.fit_votes(texts, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near copies (five-word shingles, similarity of 0.8 or more) keep the document with the smallest id.

    Rows that share an id stay or go together; a row without an id goes if a near copy has one.
    """
    linked = set_join.link_similar(docs.select("doc_id", "text"))
    copies = linked.where("NOT row.doc_id <=> component_id").select("row.doc_id").distinct()
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["doc_id"]), "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of 50 bytes or more that an earlier document has; drop documents of which nothing is left."""
    result = suffix_sort.drop_repeated_bytes(docs, whole_characters=True)
    return _with_text(result.where("n_removed = 0 OR n_removed < n_bytes"), docs.columns, F.col("kept").cast("string"))


def cut_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out benchmark passages; drop documents that consist of them by more than half."""
    result = decontaminate.mark_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _with_text(result.where("2 * n_hit <= n_words"), docs.columns, F.col("clean"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents towards levelled sources, languages and layouts.

    ``copies`` says how often to use each; it takes the place of a column of that name.
    """
    drop_shuffles(spark)
    result = mixing.sample_to_targets(docs, mixing.LEVELLED)
    return result.select(*[F.col(f"row.`{c}`") for c in docs.columns if c != "copies"], "copies")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", cut_benchmarks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        last, docs = docs, stored(stage(spark, docs, folder))
        discard(last)
    return docs
