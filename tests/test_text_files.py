"""Tests for per-store text file output: sheets, logs and pages."""

from pathlib import Path

import pytest
from tillcast.operators.occupancy import latest_per_minute
from tillcast.sources.files import write_bytes
from tillcast.sources.storage import write_text_files


def make_samples_df(spark, num_stores, num_days, num_minutes):
    offset = f"make_dt_interval(int(id DIV {num_stores * num_minutes}), 0, int(id DIV {num_stores} % {num_minutes}))"
    columns = (
        f"id % {num_stores} AS store_id",
        f"TIMESTAMP_NTZ '2017-03-01 11:00:00' + {offset} AS ts",
        "id AS open_tabs",
    )
    return spark.range(num_stores * num_days * num_minutes).selectExpr(*columns)


def test_write_rejects_store_split_across_partitions_and_preserves_existing_file(
    spark, out
):
    lines_df = spark.range(2, numPartitions=2).selectExpr(
        "1L AS store_id", "string(id) AS line"
    )
    write_text_files(lines_df.coalesce(1), out, "lines.txt")
    with pytest.raises(ValueError, match="one partition"):
        write_text_files(lines_df, out, "lines.txt")
    assert Path(out, "store_id=1", "lines.txt").read_text() == "0\n1\n"
