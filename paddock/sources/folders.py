"""Partitioned tables on local and mounted file systems, written and read by the tasks through Arrow.

Without its native library, Hadoop's local file system starts a process for every new
folder, file and checksum to set its permissions.  For a table of many small partitions that
takes far longer than writing the rows.  Listing and opening such a table's files through
Spark's own reader likewise takes far longer than reading the rows.
"""

from __future__ import annotations

import itertools
import os
import posixpath
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from paddock.operators.shipping import ship_by_value

ship_by_value(__name__)

#: The folder name's value for rows without one.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Rows that are encoded, or handed on, together.
GROUP_ROWS = 1 << 17
#: From so many partition folders on, a table is read by ``scan``.
MANY_FOLDERS = 1000
#: Folders that one task lists, and files that one task reads, on average.
FOLDERS_PER_TASK = 4000


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` without its scheme if it lies on a local or mounted file system, else None."""
    if path.startswith("/"):
        default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
        return path.rstrip("/") if default is None or default.startswith("file:") else None
    return re.sub("^file:/+", "/", path).rstrip("/") if path.startswith("file:/") else None


def can_write(df: DataFrame, path: str, column: str) -> bool:
    """Whether ``overwrite`` takes this table: whole numbers name its folders, on a local path."""
    return (column in df.columns and isinstance(df.schema[column].dataType, IntegralType)
            and local_folder(df.sparkSession, path) is not None)


def _runs(batches: Iterator, column: str) -> Iterator:
    """Neighbouring rows of one value in ``column``, as (value, the rows without that column)."""
    import pyarrow.compute as pc

    for batch in batches:
        runs, rest, start = pc.run_end_encode(batch.column(column)), batch.drop_columns([column]), 0
        for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield value, rest.slice(start, end - start)
            start = end


def _some(run: Iterator) -> tuple[list, int]:
    """The next pieces of a run, together at least ``GROUP_ROWS`` rows unless it ends, and their number of rows."""
    pieces, held = [], 0
    while held < GROUP_ROWS and (piece := next(run, None)):
        pieces.append(piece[1])
        held += piece[1].num_rows
    return pieces, held


def _writer(staged: str, column: str):
    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.parquet as pq

        name, rows = uuid.uuid4().hex, 0
        # Rows come sorted by the column, so one file is open at a time.
        for value, run in itertools.groupby(_runs(batches, column), key=lambda piece: piece[0]):
            folder = f"{staged}/{name}/{column}={NO_VALUE if value is None else value}"
            os.makedirs(folder)
            pieces, held = _some(run)
            # In a small file, dictionaries and statistics take longer to write and read than the rows.
            large = held >= GROUP_ROWS
            with (pa.OSFile(f"{folder}/part-{name}.parquet", "wb") as out,
                  pq.ParquetWriter(out, pieces[0].schema, use_dictionary=large, write_statistics=large) as file):
                while pieces:
                    file.write_table(pa.Table.from_batches(pieces))
                    rows += held
                    pieces, held = _some(run)
        if rows:
            yield pa.RecordBatch.from_pydict({"folder": [name], "rows": [rows]})
    return write


def _install(files, staged: str, table: str, done: list, replace: bool) -> None:
    """Move the partition folders of the finished tasks into the table, with ``replace`` in place of those it has."""
    from pyarrow import fs as pafs

    made = set()
    for task in done:
        for name in os.listdir(f"{staged}/{task.folder}"):
            part, target = f"{staged}/{task.folder}/{name}", f"{table}/{name}"
            if name not in made:
                if replace and files.get_file_info(target).type != pafs.FileType.NotFound:
                    files.delete_dir(target)
                files.move(part, target)
                made.add(name)
            else:
                for file in os.listdir(part):
                    files.move(f"{part}/{file}", f"{target}/{file}")


def overwrite(df: DataFrame, path: str, column: str, *, keep_others: bool = False) -> int:
    """Replace the partitioned table in ``path`` with ``df``; returns the number of rows written.

    With ``keep_others`` only the partitions for which ``df`` has rows are replaced.  Every
    attempt of a task writes to a folder of its own beside the table.  Files move into
    the table when all tasks are done, and only those of the attempts that count, so a write
    that fails leaves the old table as it was.
    """
    from pyarrow import fs as pafs

    files, table = pafs.LocalFileSystem(), local_folder(df.sparkSession, path)
    staged = posixpath.join(posixpath.dirname(table), f"_{posixpath.basename(table)}-{uuid.uuid4().hex[:12]}")
    files.create_dir(staged)
    try:
        done = (df.sortWithinPartitions(column)
                .mapInArrow(_writer(staged, column), "folder string, rows bigint").collect())
        if keep_others:
            files.create_dir(table)
        else:
            # Spark empties the table, its files then come in from beside it.
            df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").partitionBy(column).parquet(path)
        _install(files, staged, table, done, keep_others)
    finally:
        files.delete_dir(staged)
    return sum(task.rows for task in done)


def _visible(names: list[str]) -> list[str]:
    return [name for name in names if not name.startswith(("_", "."))]


def many_folders(spark: SparkSession, path: str, schema: StructType) -> list[str]:
    """The partition folders of a table that ``scan`` should read, else an empty list.

    It reads local tables of at least ``MANY_FOLDERS`` folders, named by one column of whole numbers.
    """
    table = local_folder(spark, path)
    names = _visible(os.listdir(table)) if table and os.path.isdir(table) else []
    if len(names) < MANY_FOLDERS:
        return []
    column = names[0].partition("=")[0]
    whole = column in schema.names and isinstance(schema[column].dataType, IntegralType)
    named = re.compile(f"{re.escape(column)}=(-?[0-9]+|{NO_VALUE})")
    flat = not any(entry.is_dir() for entry in os.scandir(f"{table}/{names[0]}"))
    return names if whole and flat and all(map(named.fullmatch, names)) else []


def _lister(table: str):
    def files(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_pydict({"file": pa.array(
                [f"{folder}/{name}" for folder in batch.column(0).to_pylist()
                 for name in _visible(os.listdir(f"{table}/{folder}"))], pa.string())})
    return files


def _reader(table: str, column: str, schema):
    """Reads files of one partition each; ``schema`` is the Arrow schema of the rows with the partition column."""
    import pyarrow as pa

    rest = pa.schema([field for field in schema if field.name != column])

    def fitted(rows):
        """A file's rows in the declared columns; those it lacks are NULL."""
        if rows.schema.names == rest.names and rows.schema.types == rest.types:
            return rows.columns
        return [rows[field.name].cast(field.type) if field.name in rows.schema.names
                else pa.nulls(rows.num_rows, field.type) for field in rest]

    def joined(pieces: list):
        values = pa.concat_arrays([pa.repeat(pa.scalar(value, schema.field(column).type), rows.num_rows)
                                   for value, rows in pieces])
        together = pa.Table.from_batches([rows for _, rows in pieces]).combine_chunks()
        return pa.Table.from_arrays([values if field.name == column else together[field.name] for field in schema],
                                    schema=schema).to_batches()

    def read(batches: Iterator) -> Iterator:
        import pyarrow.parquet as pq

        pieces, held = [], 0
        for batch in batches:
            for name in batch.column(0).to_pylist():
                value = name.partition("/")[0].partition("=")[2]
                with pa.OSFile(f"{table}/{name}") as source, pq.ParquetFile(source, coerce_int96_timestamp_unit="us") as file:
                    for rows in file.iter_batches(GROUP_ROWS, columns=rest.names, use_threads=False):
                        pieces.append((None if value == NO_VALUE else int(value),
                                       pa.RecordBatch.from_arrays(fitted(rows), schema=rest)))
                        held += rows.num_rows
                        if held >= GROUP_ROWS:
                            yield from joined(pieces)
                            pieces, held = [], 0
        if pieces:
            yield from joined(pieces)
    return read


def scan(spark: SparkSession, path: str, schema: StructType, names: list[str]) -> DataFrame:
    """The rows of a partitioned table, read file by file from its folders ``names`` (see ``many_folders``)."""
    import pyarrow as pa

    table, column = local_folder(spark, path), names[0].partition("=")[0]
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-len(names) // FOLDERS_PER_TASK))
    files = (spark.createDataFrame(pa.table({"folder": names})).repartition(tasks, "folder")
             .mapInArrow(_lister(table), "file string").repartition(tasks, "file"))
    return files.mapInArrow(_reader(table, column, spark.createDataFrame([], schema).toArrow().schema), schema)
