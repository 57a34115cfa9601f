"""Tables with very many small partitions, such as one per client, date and run.

On folders that all machines mount, Spark's writer starts several processes for each file, only to set its permissions.
With a file or more per partition that takes nearly all of the time, so there tasks write the files themselves, and new
partitions are moved into the table. The folders have the names that Spark gives them: it reads the table as any other, and
replaces partitions that are there already.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = {ord(c): f"%{ord(c):02X}" for c in [*map(chr, range(1, 32)), *"\"#%'*/:=?\\\x7f{[]^"]}
#: Rows that a task gathers before it writes them to a partition's file.
GROUP_ROWS = 100_000


def folder_name(names: tuple[str, ...], values: tuple) -> str:
    """The folder of a partition below its table."""
    texts = ("" if v is None else str(v).translate(_ESCAPED) for v in values)
    return "/".join(f"{name}={text or NO_VALUE}" for name, text in zip(names, texts))


def _slices(batches: Iterator[pa.RecordBatch], names: tuple[str, ...]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Each run of rows with the same partition values, without these columns."""
    for batch in batches:
        rest, columns = batch.drop_columns(list(names)), [batch.column(name) for name in names]
        ends = sorted({end for column in columns for end in pc.run_end_encode(column).run_ends.to_pylist()})
        for start, end in pairwise([0, *ends]):
            yield tuple(column[start].as_py() for column in columns), rest.slice(start, end - start)


def _write_new(rows: DataFrame, names: tuple[str, ...], folder: str) -> None:
    """Writes rows below folder. A task that is repeated writes the same files again, each in one step."""

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        for values, parts in groupby(_slices(batches, names), key=lambda part: part[0]):
            place = f"{base}/{folder_name(names, values)}"
            store.create_dir(place)
            begun = f"{place}/_{task.taskAttemptId()}"
            first = next(parts)[1]
            with store.open_output_stream(begun) as file, pq.ParquetWriter(file, first.schema) as writer:
                group = [first]
                for _, part in parts:
                    if sum(map(len, group)) >= GROUP_ROWS:
                        writer.write_table(pa.Table.from_batches(group))
                        group = []
                    group.append(part)
                writer.write_table(pa.Table.from_batches(group))
            store.move(begun, f"{place}/part-{task.partitionId():05d}.parquet")
        yield from ()

    rows.sortWithinPartitions(*names).mapInArrow(written, "done boolean").count()


def _put_new(store: fs.FileSystem, begun: str, target: str, depth: int) -> bool:
    """Moves the partitions that target lacks there, as whole folders; returns whether others are left."""
    left = False
    for folder in store.get_file_info(fs.FileSelector(begun)):
        place = f"{target}/{folder.base_name}"
        if store.get_file_info(place).type == fs.FileType.NotFound:
            store.move(folder.path, place)
        else:
            left |= depth == 1 or _put_new(store, folder.path, place, depth - 1)
    return left


def overwrite_partitions(rows: DataFrame, names: tuple[str, ...], path: str) -> None:
    """Replaces the partitions that rows have values of, and leaves all others as they are.

    Nothing changes at path before all files are written.
    """
    spark = rows.sparkSession
    replace = lambda df: df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*names).parquet(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if hadoop.getScheme() != "file":
        replace(rows)
        return
    folder = hadoop.makeQualified(target).toUri().toString()
    store, base = fs.FileSystem.from_uri(folder)
    # Spark takes names that begin with '_' for no data.
    begun = f"_begun-{uuid.uuid4().hex}"
    store.create_dir(f"{base}/{begun}")
    _write_new(rows, names, f"{folder}/{begun}")
    if _put_new(store, f"{base}/{begun}", base, len(names)):
        replace(spark.read.schema(rows.schema).parquet(f"{folder}/{begun}").select(*rows.columns))
    store.delete_dir(f"{base}/{begun}")
