"""Ready-made jobs over the tables ``documents``, ``pages``, ``embeddings`` and
``conversations``, each ``(spark, folder) -> DataFrame``. Vocabulary files come from the
folder that the environment variable ``TOKENIZER_DIR`` names on the driver."""

from __future__ import annotations

import os

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (bpe, exact_copies, importance, language, mixing, nearest, quality, repeats, similar_sets,
                           site_lines, token_counts)
from tidewater.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_pieces() -> list[str]:
    """Pieces of the public 32k vocabulary, without its control and byte entries."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    return [pieces.id_to_piece(i) for i in range(pieces.vocab_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]


def whole_vectors(table: DataFrame, scale: int, *columns: str) -> DataFrame:
    """The given columns and ``vector``: every component times ``scale``, rounded down.
    Rows whose ``embedding`` is null or holds a null or non-finite component are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return table.where(finite).select(*columns, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Identical documents: the one with the largest id stays."""
    return exact_copies.copy_groups(read_table(spark, folder, "documents"), keep="largest")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, the sources weighing
    5, 2, 1 in turn and no document repeated more than three times."""
    return mixing.words_taken(read_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, folder, "documents"), bpe.load(vocabulary("word_bpe_49k.json")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document under the public 32k vocabulary."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), token_counts.marked_pieces(word_pieces()))


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page without the lines that its site repeats."""
    pages = read_table(spark, folder, "pages")
    return site_lines.drop_site_lines(pages, "page_id", site_lines.host_of(F.col("url")), site_lines.html_lines(F.col("html")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a label;
    ``held_out`` marks the fifth that was kept from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train(docs.where(~held_out), word_pieces())
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links between texts that share at least 85% of their runs of
    four words."""
    return similar_sets.similar_groups(read_table(spark, folder, "documents"), words=4, percent=85)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the largest inner product, all
    components taken as whole 1024ths."""
    points = whole_vectors(read_table(spark, folder, "embeddings"), 1024, "vec_id")
    return nearest.top_k(points, points.where(F.col("vec_id") % 100 == 0), k=10)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 200 bytes that occur twice."""
    cut = repeats.cut_repeats(read_table(spark, folder, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones;
    ``held_out`` marks the quarter that was kept from training."""
    docs, held_out = read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.train(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of all documents with at least 20 words, drawn to resemble the benchmark
    texts, with the scores behind the draw."""
    return importance.draw_ranks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
