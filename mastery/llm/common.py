"""What the corpus operators share: scratch tables and per-batch text functions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from mastery.llm.words import text_bytes

SLICE_BYTES = 4 << 20
FILTER_BITS = 1 << 24
BITMAP_BITS = 1 << 15  # of one value of bitmap_construct_agg
TextFunction = Callable[..., list]


class Scratch:
    """A fresh folder for intermediate tables under the session's
    `spark.checkpoint.dir`, which every executor must be able to reach.
    Reading a written table back cuts the lineage: a lost executor costs one
    stage, not the whole job."""

    def __init__(self, spark: SparkSession):
        root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not root:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        self.spark, self.root = spark, f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def likely_rows(rows: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` may be among that of `members`: all that are, and few others.

    Spares a join from moving every row. The values are hashed into bitmaps of
    FILTER_BITS together (2 MB), so that they can be broadcast at any size; with
    very many members more rows pass, and the join after it decides.
    """
    spot = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    part, at = F.floor(spot / BITMAP_BITS), spot % BITMAP_BITS
    bitmaps = members.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (part == F.col("_part")) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return rows.join(F.broadcast(bitmaps), found, "left_semi")


def draw_texts(hashed: DataFrame, label: str, limit: int) -> DataFrame:
    """(label, _draw) of at most `limit` different texts of each label, those with
    the smallest hashes. `hashed` holds these two columns; no text is moved."""
    turn = Window.partitionBy(label).orderBy("_draw")
    ranked = hashed.select(label, "_draw").distinct().withColumn("_turn", F.row_number().over(turn))
    return ranked.where(F.col("_turn") <= limit).drop("_turn")


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of at most `limit` bytes of text (or one row)."""
    _, offsets = text_bytes(batch.column(column))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts data[offsets[i]:offsets[i + 1]] as a string column."""
    at = pa.py_buffer(offsets.astype(np.int32))
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, at, pa.py_buffer(np.ascontiguousarray(data))])


def with_text_columns(df: DataFrame, text: str, function: TextFunction, added: T.StructType, keep_text: bool = True, using: Sequence[str] = ()) -> DataFrame:
    """Append columns computed from whole texts, many at a time.

    `function` gets the texts' bytes and offsets (a null text is empty), then the
    columns named in `using`, and returns one array or list per added column. Input columns named like an added one
    are replaced; `keep_text=False` leaves the text column out of the result.
    """
    names = {f.name.lower() for f in added}
    source = df.select(*[df[f.name] for f in df.schema if f.name.lower() not in names or f.name == text])
    kept = [f for f in source.schema if f.name.lower() not in names and (keep_text or f.name != text)]
    schema = T.StructType(kept + list(added))
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                new = function(*text_bytes(part.column(text)), *map(part.column, using))
                columns = [part.column(f.name) for f in kept]
                columns += [x if isinstance(x, pa.Array) else pa.array(x, arrow.field(f.name).type) for f, x in zip(added, new)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)
