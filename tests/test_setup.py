"""First-run setup builds missing outputs in order and keeps existing ones."""

import os
import tempfile

from povista.models.delay import DelayParams
from povista.sources import storage


def test_uncommitted_output_does_not_count(spark):
    root = tempfile.mkdtemp(prefix="run-")
    half = storage.new_version(root + "/out")
    spark.range(3).write.parquet(half)
    assert storage.latest_version(spark, root + "/out") is None
    storage.mark_committed(spark, half)
    assert storage.latest_version(spark, root + "/out") == half
