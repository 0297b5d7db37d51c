"""File scans and sinks: CSV, Parquet, JSON documents and folders of documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import list_folder, path_exists


def scan_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """UTF-8 CSV with a header; every column is text.  Doubled quotes and embedded newlines are handled."""
    return (
        spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
        .option("inferSchema", False).option("encoding", "UTF-8").csv(path)
    )


def scan_json_document(spark: SparkSession, path: str, schema: T.StructType | None = None, one_per_file: bool = True) -> DataFrame:
    """JSON documents as rows: each file is one (possibly large) document, or with
    ``one_per_file=False`` each line of a file is one document."""
    reader = spark.read.option("multiLine", one_per_file)
    return reader.schema(schema).json(path) if schema is not None else reader.json(path)


def sink_parquet(df: DataFrame, path: str, single_file: bool = False, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet dataset; ``single_file`` funnels the final write through one task (opt-in)."""
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sink_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite CSV with a header; values are written unchanged (no whitespace trimming).

    ``single_file`` repartitions to one partition just before the write, so
    upstream work stays parallel and only the final file is written by one task.
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("overwrite").option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8").csv(path)
    )


def sink_by_category(df: DataFrame, path: str, by: str) -> None:
    """One output folder per category value; a rerun replaces the folders instead of appending."""
    df.write.mode("overwrite").partitionBy(by).parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` and return what was written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_versions(spark: SparkSession, folder: str) -> tuple[str | None, str]:
    """The newest complete version of the table kept in ``folder`` (None without one), and the path of the next.

    A version counts only once Spark has marked it complete, so a run that
    stops half way changes nothing.
    """
    versions = sorted(int(name.removeprefix("version-")) for name in list_folder(spark, folder) if name.startswith("version-"))
    complete = [n for n in versions if path_exists(spark, f"{folder}/version-{n}/_SUCCESS")]
    newest = f"{folder}/version-{complete[-1]}" if complete else None
    return newest, f"{folder}/version-{versions[-1] + 1 if versions else 1}"


# Bytes that could be read in the time it takes to open a file.
SMALL_FILE_COST = 64 * 1024


def scan_small_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Files found recursively under ``root``, with ``path`` and ``content``, many small ones to a task.

    Spark counts 4 MB for opening a file when it packs files into tasks, so a
    few small files fill one.  Its setting belongs to a session: the files are
    scanned by one of their own, with the caller's other settings.
    """
    scanning = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            scanning.conf.set(key, value)
    scanning.conf.set("spark.sql.files.openCostInBytes", SMALL_FILE_COST)
    files = scanning.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(root)
    view = f"files_{uuid.uuid4().hex}"
    files.select("path", "content").createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


DOCUMENT_SCHEMA = "path string, page int, text string, error string"


def scan_documents(
    spark: SparkSession,
    root: str,
    glob: str = "*",
    extract: Callable[[bytes], list[str]] | None = None,
) -> DataFrame:
    """Find files recursively under ``root`` and extract their text, page by page.

    Without ``extract`` each file is one page of UTF-8 text; other files are errors.
    With ``extract`` (bytes to a list of page texts) the extractor runs on
    the executors over Arrow batches; a file that fails gives one row with
    its error and no text, and the run goes on.  Each page ends in a newline.
    """
    files = scan_small_files(spark, root, glob)
    if extract is None:
        text = F.col("content").cast("string")
        readable = F.is_valid_utf8(text)
        return files.select(
            "path", F.when(readable, 1).alias("page"),
            F.when(readable, F.when(F.endswith(text, F.lit("\n")), text).otherwise(F.concat(text, F.lit("\n")))).alias("text"),
            F.when(~readable, F.lit("not valid UTF-8")).alias("error"),
        )

    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    for i, page in enumerate(extract(bytes(content)), start=1):
                        out.append((path, i, page if page.endswith("\n") else page + "\n", None))
                except Exception as exc:  # a bad file is reported, not fatal
                    out.append((path, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["path", "page", "text", "error"])

    return files.mapInPandas(pages, DOCUMENT_SCHEMA)
