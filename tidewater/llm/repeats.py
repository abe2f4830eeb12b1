"""Removal of passages that occur more than once in a corpus, to the byte.

Every window of ``length`` bytes has an anchor: the gram in it whose hash is smallest.
Equal windows have equal anchors, so windows meet by anchor. Consecutive windows with the
same anchor travel as one segment. Segments that are equal as a whole are counted; the
others, where a repeated passage begins or ends, are put together by anchor into shards of
bounded size and searched with a suffix array. Where too many of them have one anchor,
their windows get anchors from longer grams, which tell more of them apart, until few
enough meet; a gram as long as the window leaves only equal ones together."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.suffixes import common_prefixes, suffix_array
from tidewater.operators.layout import checkpoint_result
from tidewater.session import run_dir

GRAM = 64
PIECE = 1 << 19  # bytes looked at together
SHARD_BYTES = 2_000_000  # at most twice as many are searched together
BLOCK = 4096  # most segments of one anchor that are searched together
BITS = np.uint64((1 << 20) - 1)
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
PLACE = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * ODD[1]
    x = (x ^ (x >> np.uint64(27))) * ODD[2]
    return x ^ (x >> np.uint64(31))


def segments(text: np.ndarray, ends: np.ndarray, length: int, gram: int = GRAM) -> np.ndarray:
    """Runs of windows with the same anchor, over texts that lie end to end: start of the
    first and of the last window, the anchor's hash, and a hash of the bytes covered in their
    order. Anchors are ``gram`` bytes long, at most ``length``."""
    if len(text) < length:
        return np.zeros((4, 0), np.uint64)
    grams = mixed(text.astype(np.uint64) + np.uint64(1))
    size = 1
    while 2 * size <= gram:
        grams = grams[:-size] * (ODD[0] + np.uint64(2 * size)) + grams[size:]
        size *= 2
    if gram > size:
        grams = grams[:size - gram] * (ODD[0] + np.uint64(2 * gram)) + grams[gram - size:]
    grams = mixed(grams)
    # sums of grams, each times a power for its place; the inverse power takes a run's place out
    powers = np.cumprod(np.full(len(grams), PLACE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * powers)])
    least = (grams & ~BITS) | np.arange(len(grams), dtype=np.uint64)
    span, size = length - gram + 1, 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if span > size:
        least = np.minimum(least[:size - span], least[span - size:])
    at = np.arange(len(least))
    fits = at + length <= ends[np.searchsorted(ends, at, "right")]
    new = np.concatenate([[True], (least[1:] != least[:-1]) | ~fits[:-1]]) & fits
    first = np.flatnonzero(new)
    last = np.concatenate([np.flatnonzero(fits[:-1] & (new[1:] | ~fits[1:])), np.flatnonzero(fits[-1:]) + len(least) - 1])
    unplaced = np.cumprod(np.full(len(grams), pow(int(PLACE), -1, 1 << 64), np.uint64))[first]
    covered = mixed((sums[last + span] - sums[first]) * unplaced + (last - first).astype(np.uint64))
    return np.stack([first.astype(np.uint64), last.astype(np.uint64), grams[(least[first] & BITS).astype(np.int64)], covered])


def repeated_bytes(bodies: list[bytes], length: int) -> np.ndarray:
    """Which bytes of the bodies, laid end to end with one byte after each, belong to a
    string of ``length`` bytes that starts at two places or more."""
    text = np.frombuffer(b"\0".join(bodies) + b"\0", np.uint8).astype(np.uint16) + 1
    stops = np.cumsum([len(b) + 1 for b in bodies]) - 1
    text[stops] = 0
    before, common = common_prefixes(text, suffix_array(text))
    at = np.flatnonzero(common >= length)
    starts = np.concatenate([at, before[at]])
    starts = np.unique(starts[starts + length <= stops[np.searchsorted(stops, starts)]])
    step = np.zeros(len(text) + 1, np.int32)
    step[starts] += 1
    step[starts + length] -= 1
    return np.cumsum(step)[:-1] > 0


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Per row its id, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken stretches that go)
    and the ``kept`` bytes, when every byte is removed that belongs to a string of
    ``length`` bytes starting anywhere else too, in the same text or another.

    Texts are taken as UTF-8, null as empty; strings never reach from one text into the
    next, and all are judged before any is removed. What stays may end within a
    character, so ``kept`` is binary. Rows that repeat an id must repeat its text; they
    count as further places. ``length`` must be at least 128."""
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))

    def anchored(gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Segments of rows (``id``, ``part``: where the body begins in its text, ``body``)."""
        def flush(pieces: list) -> pa.RecordBatch:
            ids, parts_of, offsets, parts = zip(*pieces)
            text, sizes = np.concatenate(parts), np.array(list(map(len, parts)))
            ends = np.cumsum(sizes)
            first, last, anchor, covered = segments(text, ends, length, gram)
            first, stop = first.astype(np.int64), last.astype(np.int64) + length
            own = np.searchsorted(ends, first, "right")
            shift = np.array(offsets)[own] - (ends - sizes)[own]
            columns = [np.array(ids)[own], np.array(parts_of)[own], first + shift, stop + shift, anchor.view(np.int64), covered.view(np.int64)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "part", "from", "to", "anchor", "print"])

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces, size = [], 0
            for batch in batches:
                for i, offset, body in zip(batch.column("id").to_pylist(), batch.column("part").to_pylist(), batch.column("body")):
                    body = np.frombuffer(body.as_buffer(), np.uint8)
                    for start in range(0, max(0, len(body) - length + 1), PIECE - length):
                        pieces.append((i, offset, offset + start, body[start:start + PIECE - 1]))
                        size += len(pieces[-1][3])
                        if size >= PIECE:
                            yield flush(pieces)
                            pieces, size = [], 0
            if pieces:
                yield flush(pieces)
        return found

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, body, parts in zip(batch.column("id").to_pylist(), batch.column("body").to_pylist(), batch.column("parts").to_pylist()):
                yield pa.RecordBatch.from_pylist([{"anchor": p["anchor"], "id": i, "from": p["from"], "alone": p["alone"],
                                                   "body": body[p["from"]:p["to"]]} for p in parts], cut_schema)

    def judged(found: DataFrame) -> DataFrame:
        """Segments that may repeat: whether each is ``alone``, none being equal to it, and
        whether to ``compare`` it with others of its anchor, for one of each equal set."""
        same, meeting = Window.partitionBy("anchor", "print"), Window.partitionBy("anchor")
        seen = found.select("*", F.count(F.lit(1)).over(same).alias("n"), F.min(F.struct("id", "from")).over(same).alias("one"),
                            (F.min("print").over(meeting) < F.max("print").over(meeting)).alias("varied"))
        compare = F.col("varied") & (F.col("one") == F.struct("id", "from"))
        return saved(seen.where("n > 1 or varied").withColumns({"alone": F.col("n") == 1, "compare": compare}).drop("n", "one", "varied", "print"))

    def saved(df: DataFrame) -> DataFrame:
        path = run_dir(df.sparkSession, "repeats")
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def searched(shard: pa.Table) -> pa.Table:
        place = np.stack([shard.column("id").to_numpy(), shard.column("from").to_numpy()])
        own = np.unique(place, axis=1, return_index=True)[1]  # rows that repeat an id bring its segments again
        anchors = shard.column("anchor").to_numpy()
        own = own[np.argsort(anchors[own], kind="stable")]
        # anchors together until they fill SHARD_BYTES, each of them whole
        sizes = pc.binary_length(shard.column("body")).to_numpy()[own]
        before = (np.cumsum(sizes, dtype=np.int64) - sizes)[np.searchsorted(anchors[own], anchors[own])]
        found = [edges_in(shard, place, some) for some in np.split(own, np.flatnonzero(np.diff(before // SHARD_BYTES)) + 1)]
        return pa.concat_tables(found)

    def edges_in(shard: pa.Table, place: np.ndarray, own: np.ndarray) -> pa.Table:
        texts = shard.column("body").take(own).to_pylist()
        gone = repeated_bytes(texts, length)
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
        a, b = edges[::2], edges[1::2]
        body = np.searchsorted(starts, a, "right") - 1
        keep = shard.column("alone").to_numpy()[own][body]
        ids, shift = place[0][own][body], place[1][own][body] - starts[body]
        return pa.table({"id": ids[keep], "from": (a + shift)[keep], "to": (b + shift)[keep]})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for i, body, spans in zip(*(batch.column(c).to_pylist() for c in ("id", "body", "spans"))):
                kept, at, removed, runs = [], 0, 0, 0
                for a, b in sorted((s["from"], s["to"]) for s in spans or ()):
                    if a > at or runs == 0:
                        kept.append(body[at:a])
                        runs += 1
                    removed += max(0, b - max(a, at))
                    at = max(at, b)
                made.append({"id": i, "n_bytes": len(body), "n_removed": removed, "n_spans": runs, "kept": b"".join([*kept, body[at:]])})
            yield pa.RecordBatch.from_pylist(made, result_schema)

    long, binary = pa.int64(), pa.binary()
    cut_schema = pa.schema([("anchor", long), ("id", long), ("from", long), ("alone", pa.bool_()), ("body", binary)])
    result_schema = pa.schema([("id", long), ("n_bytes", long), ("n_removed", long), ("n_spans", long), ("kept", binary)])

    found_schema = "id long, part long, `from` long, `to` long, anchor long, print long"
    seen = judged(rows.withColumn("part", F.lit(0)).mapInArrow(anchored(GRAM), found_schema))
    whole, few, gram = [seen.where("not alone").select("id", "from", "to")], [], GRAM
    wanted = seen.where("compare").groupBy("id").agg(F.collect_set(F.struct("from", "to", "anchor", "alone")).alias("parts"))
    meeting = saved(rows.join(wanted, "id").mapInArrow(bodies, "anchor long, id long, `from` long, alone boolean, body binary"))
    while True:
        met = meeting.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("body")).alias("size"))
        crowded = checkpoint_result(met.where((F.col("n") > BLOCK) | (F.col("size") > SHARD_BYTES)).select("anchor"))
        if crowded.isEmpty():
            few.append(meeting)
            break
        few.append(meeting.join(crowded, "anchor", "left_anti"))
        gram = length - (length - gram) // 4
        again = saved(meeting.join(crowded, "anchor", "left_semi").select("id", F.col("from").alias("part"), "body").dropDuplicates(["id", "part"]))
        seen = judged(again.mapInArrow(anchored(gram), found_schema))
        whole.append(seen.where("not alone").select("id", "from", "to"))
        cut_out = F.substring("body", F.col("from") - F.col("part") + 1, F.col("to") - F.col("from"))
        meeting = saved(seen.where("compare").join(again, ["id", "part"]).select("anchor", "id", "from", "alone", cut_out.alias("body")))

    members = reduce(DataFrame.unionByName, few)
    size = members.agg(F.coalesce(F.sum(F.length("body")), F.lit(0))).first()[0]
    dealt = members.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(max(1, -(-size // SHARD_BYTES)))))
    edges = dealt.groupBy("shard").applyInArrow(searched, "id long, `from` long, `to` long")

    spans = reduce(DataFrame.unionByName, [*whole, edges]).distinct()
    by_text = spans.groupBy("id").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    made = rows.join(by_text, "id", "left").mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return made.withColumnRenamed("id", id_col)
