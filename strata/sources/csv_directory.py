"""Loading a folder of headered CSV files into one all-string table per file.

Header names are normalised so every file loads under safe column names:
trim; every character that is not a letter or digit becomes '_'; cut to
100 characters; an empty name or one starting with a digit becomes
``Col<position>`` (1-based); a name met again gets ``_1``, ``_2`` … in order.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.sources.files import CSV_READ_OPTIONS, csv_headers, list_files, parse_header_line

MAX_NAME_LENGTH = 100


def normalise_header(names: list[str]) -> list[str]:
    """Apply the column-name rule to a header, in order.

    Every character that is not a letter or digit becomes ``_``. A name met
    again, in any case, gets the next free number.
    """
    out: list[str] = []
    taken: set[str] = set()
    for position, raw in enumerate(names, start=1):
        name = re.sub(r"[\W_]", "_", raw.strip())[:MAX_NAME_LENGTH]
        if not name or name[0].isdigit():
            name = f"Col{position}"
        unique, n = name, 0
        while unique.lower() in taken:
            n += 1
            unique = f"{name}_{n}"
        taken.add(unique.lower())
        out.append(unique)
    return out


def read_csv_as_strings(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """Read one headered CSV file with every column as a verbatim string.

    Quoted fields may span lines; no text (such as ``NA``) is read as NULL
    except an empty unquoted field; a quoted empty field is an empty string.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("enforceSchema", "true")
            .option("sep", sep).option("encoding", "UTF-8").csv(path))


def load_csv_directory(spark: SparkSession, folder: str, out_folder: str | None = None,
                       sep: str = ",") -> DataFrame:
    """Load every ``*.csv`` file in ``folder``; report (table_name, column_names, row_count).

    Each file becomes one all-string table named after the file; with
    ``out_folder`` it is written there as Parquet. Headers are read in one
    distributed scan; each file is then read as its own table.
    """
    files = list_files(spark, folder, ".csv")
    headers = {r.file_path: r.header for r in csv_headers(spark, files).collect()} if files else {}
    reports = []
    for path in files:
        name = path.rsplit("/", 1)[-1][: -len(".csv")]
        raw = headers.get(path)
        columns = normalise_header(parse_header_line(raw, sep)) if raw else []
        if columns:
            table = read_csv_as_strings(spark, path, columns, sep)
            if out_folder:
                table.write.mode("overwrite").parquet(f"{out_folder.rstrip('/')}/{name}")
                table = spark.read.parquet(f"{out_folder.rstrip('/')}/{name}")
            rows = table.count()
        else:
            rows = 0
        reports.append((name, columns, rows))
    return spark.createDataFrame(reports, "table_name string, column_names array<string>, row_count bigint")
