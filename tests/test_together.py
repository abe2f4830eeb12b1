from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.helpers import spark_rows
from tidewater.operators import together


def shuffle_files(spark):
    """Name and size of each shuffle file that this session holds."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {f.getName(): f.length() for f in map(files.apply, range(files.size())) if f.getName().endswith(".data")}


def test_large_groups_send_little_between_tasks(spark):
    # 400 groups with 300 of 2,000 items each
    held = spark.range(400 * 300).selectExpr("id % 400 AS g", "concat('item ', pmod(xxhash64(id), 2000)) AS item")
    before = shuffle_files(spark)
    together.most_together(held, "g", "item", 3, at_once=16).collect()
    assert 0 < sum(size for name, size in shuffle_files(spark).items() if name not in before) < 4_000_000


def test_ties_go_to_the_smaller_item(spark):
    held = spark.createDataFrame([(g, x) for g, items in enumerate(["dcba", "dcba", "ab", "e"]) for x in items + items[:1]], "g int, item string")
    got = spark_rows(together.most_together(held, "g", "item", 2, at_once=1))
    assert got == Counter([("a", 1, "b", 3), ("a", 2, "c", 2), ("b", 1, "a", 3), ("b", 2, "c", 2), ("c", 1, "a", 2), ("c", 2, "b", 2), ("d", 1, "a", 2), ("d", 2, "b", 2)])


def test_counting_in_small_steps_finds_every_pair(monkeypatch):
    monkeypatch.setattr(together, "STEP", 7)
    draw = np.random.default_rng(1)
    sets = [sorted(draw.choice(20, draw.integers(2, 15), replace=False).tolist()) for _ in range(50)]
    dealt = list(together.dealer(3, 7)(iter([pa.RecordBatch.from_arrays([pa.array(sets, pa.list_(pa.int32()))], ["items"])])))
    found = {}
    for pair in {x for batch in dealt for x in batch.column(0).to_pylist()}:
        own = [batch.filter(pa.array([x == pair for x in batch.column(0).to_pylist()])) for batch in dealt]
        for made in together.pair_counter(3, 7, 20, np.int32)((pa.scalar(pair),), iter(own)):
            found |= {(r["id"], r["with"]): r["n"] for r in made.to_pylist()}
    expected = Counter(pair for s in sets for pair in combinations(s, 2))
    assert found == {p: n for (a, b), n in expected.items() for p in ((a, b), (b, a))}
