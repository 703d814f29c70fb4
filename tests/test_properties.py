"""Property tests: upserts fold like a dictionary, positions do not depend on partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketyard.operators.ordering import dense_index, latest_per_key
from marketyard.operators.upsert import upsert

keys = st.sampled_from(["a", "b", "c", "d"])
values = st.one_of(st.none(), st.integers(-5, 5))
batch = st.lists(st.tuples(keys, values), max_size=12)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(batch, min_size=1, max_size=3))
def test_upserts_equal_a_dictionary_fold(spark, batches):
    expect: dict[str, int | None] = {}
    target = None
    for i, rows in enumerate(batches):
        for k, v in rows:
            expect[k] = v
        df = spark.createDataFrame(
            [(k, v, f"file{i}", j) for j, (k, v) in enumerate(rows)], "k string, v int, source_file string, source_row long"
        )
        b = latest_per_key(df, ["k"]).select("k", "v")
        target = upsert(target, b, "k")
    got = {r["k"]: r["v"] for r in target.collect()} if target is not None else {}
    assert got == expect


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.integers(0, 50)), min_size=1, max_size=40),
       st.integers(1, 6))
def test_dense_index_ignores_partitioning(spark, rows, parts):
    data = [(k, f"f{r % 3}", i) for i, (k, r) in enumerate(rows)]
    df = spark.createDataFrame(data, "order_id string, source_file string, source_row long").repartition(parts)
    order = [F.col("order_id").asc_nulls_last(), F.col("source_file"), F.col("source_row")]
    got = {r["source_row"]: r["row_index"] for r in dense_index(df, order).collect()}
    ranked = sorted(data, key=lambda r: (r[0] is None, r[0] or "", r[1], r[2]))
    assert got == {r[2]: i for i, r in enumerate(ranked)}
