"""Jobs over the goods catalogue (``goods``: id, goods_sn, goods_cname,
goods_ename, goods_price), a table landed from a relational database."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.codec import bytes_int, bytes_long, long_bytes, low_bytes, utf8_bytes, utf8_text
from tidewater.functions.text import contains_text, tab_join
from tidewater.operators.ranking import top_k
from tidewater.operators.rowwise import map_batches
from tidewater.sources.custom_sink import Sink, load_rows
from tidewater.sources.tables import read_table
from tidewater.sources.topics import encode_records
from tidewater.streaming.runner import read_batches

GOODS_COLUMNS = ["id", "goods_sn", "goods_cname", "goods_ename", "goods_price"]


def goods(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "goods")


def price_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per-row arithmetic and tuple building: doubled price and a (serial, id) pair."""
    return goods(spark, folder).select(
        "id",
        (F.col("goods_price") * 2).alias("price2"),
        F.struct("goods_sn", "id").alias("pair"),
    )


PRICE_PAIRS_SQL = """
SELECT id, goods_price * 2 AS price2, {'goods_sn': goods_sn, 'id': id} AS pair FROM goods
"""


def cheap_even_goods(spark: SparkSession, folder: str, max_price: float = 100.0) -> DataFrame:
    """Goods with an even id and a price below ``max_price``; the price test is
    pushed into the scan and a null price fails it."""
    return goods(spark, folder).where(
        (F.col("id") % 2 == 0) & (F.col("goods_price") < max_price)
    ).select("id", "goods_price")


CHEAP_EVEN_GOODS_SQL = "SELECT id, goods_price FROM goods WHERE id % 2 = 0 AND goods_price < 100"


def names_containing(spark: SparkSession, folder: str, needle: str = "zhao") -> DataFrame:
    """Goods whose English name contains ``needle`` (case-sensitive, raw text);
    every matching row is kept."""
    return goods(spark, folder).where(contains_text(F.col("goods_ename"), needle)).select("id", "goods_ename")


NAMES_CONTAINING_SQL = "SELECT id, goods_ename FROM goods WHERE contains(goods_ename, 'zhao')"


def name_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``goods_ename<TAB>goods_cname`` per row, null when either is null."""
    return goods(spark, folder).select("id", tab_join(F.col("goods_ename"), F.col("goods_cname")).alias("line"))


NAME_LINES_SQL = "SELECT id, goods_ename || chr(9) || goods_cname AS line FROM goods"


def id_name_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Ids as 8-byte big-endian integers (and their low 4 bytes) and Chinese names
    as UTF-8, with each decoded back."""
    g = goods(spark, folder).select("id", "goods_cname")
    enc = g.select(
        "id",
        long_bytes(F.col("id")).alias("id_bytes"),
        utf8_bytes(F.col("goods_cname")).alias("cname_bytes"),
    ).withColumn("id_low4", low_bytes(F.col("id_bytes"), 4))
    return enc.select(
        "id", "id_bytes", "id_low4", "cname_bytes",
        bytes_long(F.col("id_bytes")).alias("id_back"),
        bytes_int(F.col("id_low4")).alias("low4_back"),
        utf8_text(F.col("cname_bytes")).alias("cname_back"),
    )


def ids_by_last_digit(spark: SparkSession, folder: str) -> DataFrame:
    """Goods ids grouped by ``id`` modulo 10 (non-negative), each list ascending."""
    g = goods(spark, folder).select(F.pmod(F.col("id"), F.lit(10)).cast("int").alias("k"), "id")
    return g.groupBy("k").agg(F.sort_array(F.collect_list("id")).alias("ids"))


IDS_BY_LAST_DIGIT_SQL = """
SELECT CAST(((id % 10) + 10) % 10 AS INTEGER) AS k, list(id ORDER BY id) AS ids FROM goods GROUP BY 1
"""


def price_sum_by_serial(spark: SparkSession, folder: str) -> DataFrame:
    """Total price and row count per serial number (null is a group); the total is
    null when every price of the group is null."""
    return goods(spark, folder).groupBy("goods_sn").agg(
        F.sum("goods_price").alias("total"), F.count(F.lit(1)).alias("n")
    )


PRICE_SUM_BY_SERIAL_SQL = "SELECT goods_sn, sum(goods_price) AS total, count(*) AS n FROM goods GROUP BY goods_sn"


def any_goods(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Any ``n`` goods rows. ``limit`` without an order reads only as many
    partitions as it needs."""
    return goods(spark, folder).select(*GOODS_COLUMNS).limit(n)


def top_priced_goods(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` dearest goods (null prices last, ties by id) with positions."""
    ranked = top_k(goods(spark, folder), [F.desc_nulls_last("goods_price"), F.asc("id")], k)
    return ranked.select(F.col("pos").cast("int"), "id", "goods_price")


TOP_PRICED_GOODS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY goods_price DESC NULLS LAST, id) AS INTEGER) AS pos, id, goods_price
FROM goods ORDER BY goods_price DESC NULLS LAST, id LIMIT 100
"""


def encoded_goods(spark: SparkSession, folder: str) -> DataFrame:
    """Each goods record as JSON message bytes, with a check that decoding the bytes
    gives back the same field values."""
    g = goods(spark, folder)
    enc = g.select(*GOODS_COLUMNS, encode_records(g, GOODS_COLUMNS).alias("value"))
    schema = "id bigint, goods_sn string, goods_cname string, goods_ename string, goods_price double"
    back = F.from_json(F.col("value").cast("string"), schema)
    same = F.lit(True)
    for c in GOODS_COLUMNS:
        same = same & back[c].eqNullSafe(F.col(c))
    return enc.select("id", "value", F.coalesce(same, F.lit(False)).alias("decoded_ok"))


class PartitionSetup:
    """What is made once for a partition: an id, and the number of rows seen so far."""

    def __init__(self):
        self.id, self.seen = uuid.uuid4().hex, 0


def doubled_prices(spark: SparkSession, folder: str, partitions: int = 4) -> DataFrame:
    """Goods run through Python partition by partition: the doubled price, the id of the
    partition's one setup, and the row's place in its partition."""

    def double(batch: pa.RecordBatch, setup: PartitionSetup) -> pa.RecordBatch:
        n, before = batch.num_rows, setup.seen
        setup.seen += n
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pc.multiply(batch.column("goods_price"), 2.0), pa.array([setup.id] * n, pa.string()),
             pa.array(range(before + 1, before + n + 1), pa.int64())], ["id", "price2", "setup_id", "seq"])

    rows = goods(spark, folder).select("id", "goods_price").repartition(partitions)
    return map_batches(rows, double, "id bigint, price2 double, setup_id string, seq bigint", PartitionSetup)


LOADED_CELL = "rowkey binary, family string, qualifier string, value binary, load int"


def load_goods_cells(spark: SparkSession, folder: str, sink: Sink, load: int, partitions: int = 4) -> None:
    """Put every goods id as an 8-byte cell under ``spark_Batch_<id>`` into a sink of the
    caller's own, marked with the load's number: all of them, or none if the load fails."""
    cells = goods(spark, folder).select(
        utf8_bytes(F.concat(F.lit("spark_Batch_"), F.col("id").cast("string"))).alias("rowkey"), F.lit("info").alias("family"),
        F.lit("count").alias("qualifier"), long_bytes(F.col("id")).alias("value"), F.lit(load).alias("load"))
    load_rows(cells.repartition(partitions), sink)


def loaded_cells(spark: SparkSession, target: str) -> DataFrame:
    """What ``load_goods_cells`` has put into the folder of a ``FolderSink`` so far."""
    return read_batches(spark, f"{target}/published/*", LOADED_CELL).select("rowkey", "family", "qualifier", "value", "load")


GOODS_CELLS_SQL = """
SELECT encode('spark_Batch_' || id) AS rowkey, 'info' AS family, 'count' AS qualifier,
       unhex(printf('%016X', id)) AS value, 2 AS load FROM goods
"""
