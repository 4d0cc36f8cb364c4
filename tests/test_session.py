from __future__ import annotations

from pyspark.sql import functions as F

from tests.support import get_final_plan
from tripmart.session import measured_broadcasts
from tripmart.workspace import materialize


def test_large_table_with_small_compressed_size_is_not_broadcast(spark):
    def get_join_plan(row_count: int) -> str:
        notes_df = materialize(
            spark.range(row_count).withColumn("note", F.lit("x" * 1000))
        )
        joined_df = notes_df.join(notes_df.toDF("id", "other_note"), "id")
        return get_final_plan(joined_df.agg(F.max("note"), F.max("other_note")))

    with measured_broadcasts(spark):
        assert "Broadcast" not in get_join_plan(20_000)
        assert "Broadcast" in get_join_plan(20)
    assert "Broadcast" in get_join_plan(20_000)
