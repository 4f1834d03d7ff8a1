"""Incremental ingestion of landed files.

Fixed-schema JSON and CSV landings use Structured Streaming file sources:
the checkpoint records which files were committed, so a rerun reads only
new files, and ``availableNow`` drains what has landed and stops.

CSV files may also gain columns over time. A stream's schema is fixed, so
``EvolvingCsvTable`` streams only the names of new files and reads the files
of each batch by their own headers.
"""

from __future__ import annotations

import csv
import io
import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, DoubleType, NumericType, StringType, StructField, StructType


def json_file_stream(spark: SparkSession, path: str, schema: StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """New JSON-lines files under ``path`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(path)


# CSV reading: quotes are escaped by doubling; an unquoted empty field is
# NULL and a quoted empty field ("") is an empty string. Spark reads both as
# NULL when ``nullValue`` is the empty string, so a NUL character (never
# present in text data) stands in for it.
CSV_READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": "\u0000",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# CSV writing: NULL as an empty field, text with commas, quotes or line
# breaks quoted, white space kept.
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "nullValue": "", "emptyValue": '""',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "encoding": "UTF-8"}


def csv_file_stream(spark: SparkSession, path: str, schema: StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """New headered CSV files under ``path`` as a stream."""
    reader = spark.readStream.schema(schema).options(**CSV_READ_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path)


def parquet_file_stream(spark: SparkSession, path: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream (staged extracts, landed envelopes)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def append_stream(stream: DataFrame, target: str, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None,
                  fmt: str = "parquet") -> StreamingQuery:
    """Checkpointed append of a stream to a file table.

    ``available_now`` drains every file that has landed and stops; otherwise
    the query polls at ``processing_time`` (default every 10 seconds).
    """
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Block until an ``availableNow`` query has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ---------------------------------------------------------- evolving CSV ----

def list_files(spark: SparkSession, folder: str, suffix: str = "", recursive: bool = False) -> list[str]:
    """Qualified file paths under ``folder`` (a driver-side metadata listing, like a file source's)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    it = fs.listFiles(path, recursive)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        rel = str(status.getPath().toString())
        if name.endswith(suffix) and not any(part.startswith((".", "_")) for part in rel.split("/")[-1:]):
            out.append(rel)
    return sorted(out)


def file_states(spark: SparkSession, path: str) -> list[list]:
    """[path, length, modification time] of every file of a table: they change whenever the table does."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(target, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append([status.getPath().toString(), status.getLen(), status.getModificationTime()])
    return sorted(found)


def qualified(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(path).toString()).rstrip("/")


def source_path() -> Column:
    """The path of the file a row comes from, as it was written (Spark's own column has it percent-encoded)."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def csv_headers(spark: SparkSession, files: list[str]) -> DataFrame:
    """(file_path, header) for each CSV file: the first line of its first split.

    The scan is distributed; within a split lines keep file order, so the
    first line of the split that starts at byte 0 is the header.
    """
    lines = (spark.read.text(files)
             .select("value", source_path().alias("file_path"),
                     F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("pos")))
    return (lines.filter(F.col("start") == 0).groupBy("file_path")
            .agg(F.min_by("value", "pos").alias("header")))


def parse_header_line(line: str, sep: str = ",") -> list[str]:
    """Split one header line with CSV quoting rules; a leading BOM is ignored."""
    return next(csv.reader(io.StringIO(line.lstrip("\ufeff")), delimiter=sep), [])


class EvolvingCsvTable:
    """A Parquet table that CSV files are appended to, each file once, and that gains the columns they bring.

    A file stream finds the new files and its checkpoint remembers those that
    are loaded. The files of one batch are written to a folder of that batch
    and the widened schema is saved beside it. A load that stops at any point
    repeats its last batch when it is run again and overwrites what that batch
    had written, so no row is missing or there twice.
    """

    FILES = "path string, modificationTime timestamp, length long, content binary"
    UNREAD = "unread_row"  # the text of rows with a value that doesn't fit its column, which then reads NULL

    def __init__(self, spark: SparkSession, path: str, checkpoint: str, known_types: StructType):
        self.spark, self.path, self.checkpoint = spark, path.rstrip("/"), checkpoint
        self.known = {f.name: f.dataType for f in known_types.fields}
        self.schemas = f"{checkpoint}/schemas"

    def _saved_schema(self, before: int | None = None) -> StructType:
        saved = self.spark.read.text(self.schemas).select("batch", "value") if list_files(self.spark, self.schemas, recursive=True) else None
        latest = saved and (saved if before is None else saved.filter(F.col("batch") < before)).orderBy(F.col("batch").desc()).first()
        return StructType.fromJson(json.loads(latest["value"])) if latest else StructType()

    def _batch(self, files: list[str], root: str, saved: StructType) -> DataFrame | None:
        """The rows of some files; columns are bound by name, and new ones get the type that their values have."""
        groups: dict[tuple, list[str]] = {}
        for row in csv_headers(self.spark, files).collect():
            groups.setdefault(tuple(h.strip() for h in parse_header_line(row.header)), []).append(row.file_path)
        types = {f.name: f.dataType for f in saved.fields} | self.known
        found: dict[str, DataType] = {}
        for names, paths in groups.items():
            if set(names) - types.keys():
                inferred = self.spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(paths)
                for name, field in zip(names, inferred.schema.fields):
                    if name not in types:
                        found[name] = _common_type(found.get(name, field.dataType), field.dataType)
        types |= found
        parts = []
        for names, paths in groups.items():
            schema = StructType([*(StructField(n, types[n]) for n in names), StructField(self.UNREAD, StringType())])
            parts.append(self.spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("columnNameOfCorruptRecord", self.UNREAD)
                         .csv(paths).withColumn("source_file", F.substr(source_path(), F.lit(len(root) + 2))))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None

    def load(self, landing: str, max_files: int = 10_000) -> int:
        """Append the files below ``landing`` that are new, ``max_files`` at a time; returns how many there were.

        Adds ``source_file`` (path relative to ``landing``) and ``ingestion_timestamp``.
        """
        root, loaded = qualified(self.spark, landing), []

        def append(files: DataFrame, batch: int) -> None:
            paths = [r.path for r in files.collect()]
            saved = self._saved_schema(before=batch)
            rows = self._batch(paths, root, saved) if paths else None
            if rows is not None:
                rows = rows.withColumn("ingestion_timestamp", F.current_timestamp())
                rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch}")
                schema = StructType([*saved.fields, *(f for f in rows.schema.fields if f.name not in saved.names)])
                (self.spark.createDataFrame([(schema.json(),)], "value string").coalesce(1)
                 .write.mode("overwrite").text(f"{self.schemas}/batch={batch}"))
            loaded.extend(paths)

        # Spark would otherwise skip files that are much older than the newest one.
        names = (self.spark.readStream.format("binaryFile").schema(self.FILES).option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true")
                 .option("maxFilesPerTrigger", str(max_files)).option("maxFileAge", "36500d").load(landing).select("path"))
        run_to_completion(names.writeStream.foreachBatch(append).option("checkpointLocation", f"{self.checkpoint}/files")
                          .trigger(availableNow=True).start())
        return len(loaded)

    def read(self) -> DataFrame:
        """All rows with the saved schema; rows from before a column came read NULL there."""
        return self.spark.read.schema(self._saved_schema()).parquet(self.path)


def _common_type(a: DataType, b: DataType) -> DataType:
    """A type that holds values of both."""
    if a == b:
        return a
    return DoubleType() if isinstance(a, NumericType) and isinstance(b, NumericType) else StringType()
