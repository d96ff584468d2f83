"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from strata.session import checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name below the cluster's shared checkpoint folder.

    Only a session without ``spark.checkpoint.dir`` gets a temporary folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    base = checkpoint_dir(spark, None if configured else tempfile.mkdtemp(prefix="strata-"))
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and return the written rows.

    This cuts the lineage: a lost executor costs a re-read of Parquet files,
    and every later use reads only the columns it needs.
    """
    spark = df.sparkSession
    path = shared_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_bytes(column: pa.Array) -> list[bytes]:
    """A text column's values as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def small_batches(batches: Iterable[pa.RecordBatch], text: str = "text",
                  most: int = 8 << 20) -> Iterable[pa.RecordBatch]:
    """Slices of the batches that hold about ``most`` bytes of text, or one longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A batch of ``schema`` from columns of values or arrays."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], type=f.type)
         for f in schema], schema=schema)
