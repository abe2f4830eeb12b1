"""Prepares a text corpus for training: language, exact copies, near copies, source mix,
tokens. Each stage reads what the one before it wrote.

Documents may repeat an id or have none; each row is judged by its own text. All columns
keep their values, whatever their names. An empty table passes through every stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, exact_copies, language, mixing, similar_sets
from tidewater.llm.jobs import vocabulary, word_pieces
from tidewater.session import run_dir
from tidewater.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: no text, no letter, or no language
    with half of the probability. If no document has a language label to learn from, all
    that have a letter stay."""
    model = language.train(docs, word_pieces())
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language.identify(docs, model, lang_out="__language", score_out="__share")
    return judged.where((F.col("__language") != language.UNDETERMINED) & (F.col("__share") >= 0.5)).drop("__language", "__share")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of identical documents."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents linked by sharing four fifths of their runs of
    five words."""
    return similar_sets.drop_similar(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.repeat_to_mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as token ids."""
    return bpe.encode(docs, bpe.load(vocabulary("word_bpe_49k.json"))).drop("text")


STAGES = [
    ("known_language", known_language),
    ("without_copies", without_copies),
    ("without_near_copies", without_near_copies),
    ("mixed", mixed),
    ("encoded", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each written to a new folder under the
    shared checkpoint folder and read back."""
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
