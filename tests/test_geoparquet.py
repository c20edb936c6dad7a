"""Tests for per-task memory usage when writing GeoParquet files."""

import pyarrow as pa
import pyarrow.parquet as pq

from scenevault.sources import geoparquet
from scenevault.sources.storage import Folder


def test_flushed_row_group_is_released_before_buffering_next(tmp_path):
    n_batches, batch_rows = 14, 1024
    text = "x" * (geoparquet.ROW_GROUP_BYTES // 4 // batch_rows)
    pool = pa.default_memory_pool()
    memory_samples = []

    def generate_batches():
        baseline_bytes = pool.bytes_allocated()
        for n in range(n_batches):
            memory_samples.append(pool.bytes_allocated() - baseline_bytes)
            row = {"n": n, "text": text, "_max_micros": n}
            yield pa.record_batch(
                {name: pa.repeat(row[name], batch_rows, pool) for name in row}
            )

    with Folder(str(tmp_path)).create("long.parquet") as stream:
        file_stats = geoparquet._write_file(
            stream, generate_batches(), {"max_micros": "n"}
        )

    assert 0 < max(memory_samples) < geoparquet.ROW_GROUP_BYTES
    assert pa.default_memory_pool().backend_name == pool.backend_name
    assert (file_stats["n_rows"], file_stats["max_micros"]) == (
        n_batches * batch_rows,
        n_batches - 1,
    )
    file = pq.ParquetFile(tmp_path / "long.parquet")
    row_groups = [
        file.read_row_group(n)["n"].unique().to_pylist()
        for n in range(file.num_row_groups)
    ]
    assert row_groups == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11], [12, 13]]
    assert file.metadata.num_rows == file_stats["n_rows"]
