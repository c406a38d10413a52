"""The distance store scales its partition count with the number of pairs."""

from pyspark.sql import functions as F

from chronocite.plans import limits
from chronocite.stores.distances import DistanceStore
from tests.builders import make_chain, make_clique, make_dated_graph, settings
from tests.compare import assert_rows_equal


def test_recomputed_pairs_are_compared_across_small_partitions(spark, tmp_path):
    store = DistanceStore(spark, str(tmp_path))
    store.update(make_dated_graph(spark, make_chain([*range(40), 0])))
    with settings(spark, {limits.TASK_ROWS: 200}):
        longer_df = store._losses(spark.range(1).toDF("paper_id")).where(
            "outcome = 'longer'"
        )
        distant_pairs = [(a, b) for a, b in make_clique(range(1, 40)) if b - a > 20]
        assert_rows_equal(
            longer_df, [(a, b, b - a, 40 - (b - a), "longer") for a, b in distant_pairs]
        )
        partition_counts = longer_df.groupBy(F.spark_partition_id()).count().collect()
    assert (
        max(pair_count for _, pair_count in partition_counts) < len(distant_pairs) / 2
    )
