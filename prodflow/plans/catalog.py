"""Catalog steps: databases, the raw table, report tables and ad-hoc SQL."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "laptops_db"
RAW_TABLE = "laptops_json"
BRAND_TABLE = "laptops_by_brand"
OPSYS_TABLE = "laptops_by_opsys"


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def path_literal(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database when it is missing."""
    where = f" LOCATION {path_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}{where}")


def table_location(spark: SparkSession, qualified: str) -> str | None:
    """The storage location of a cataloged table, or None when it does not exist."""
    if not spark.catalog.tableExists(qualified):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect():
        if row.col_name == "Location":
            return row.data_type
    return None


def _same_location(a: str | None, b: str) -> bool:
    def norm(p: str) -> str:
        return p.rstrip("/").removeprefix("file:").lstrip("/")
    return a is not None and norm(a) == norm(b)


def lines_table(table: str) -> str:
    """Name of the table of text lines under a crawled table."""
    return f"{table}_lines"


def _make_way(spark: SparkSession, qualified: str) -> None:
    """Drop the external table of this name, if there is one; refuse if it is managed, as its files would go too."""
    kind = spark.catalog.getTable(qualified).tableType if spark.catalog.tableExists(qualified) else None
    if kind == "MANAGED":
        raise ValueError(f"{qualified} is a managed table; registering over it would delete its files")
    if kind == "EXTERNAL":
        spark.sql(f"DROP TABLE {'.'.join(map(quote_name, qualified.split('.')))}")


def register_external_table(
    spark: SparkSession, database: str, table: str, path: str, fmt: str,
    schema: str | None = None, partition_cols: list[str] | None = None, replace: bool = True,
) -> str:
    """Register files at ``path`` as an external table; dropping it never deletes data.

    An external table of this name is replaced.  A managed table is not: dropping it
    would delete its files.

    A table already registered at the same location is kept (its listing is
    refreshed), so registering the same folder twice is harmless.
    """
    qualified = f"{database}.{table}"
    name = f"{quote_name(database)}.{quote_name(table)}"
    if _same_location(table_location(spark, qualified), path) and not schema:
        spark.catalog.refreshTable(qualified)
        return qualified
    if replace:
        _make_way(spark, qualified)
        if spark.catalog.tableExists(qualified):
            spark.sql(f"DROP VIEW {name}")
    cols = f" ({schema})" if schema else ""
    parts = f" PARTITIONED BY ({', '.join(quote_name(c) for c in partition_cols)})" if partition_cols else ""
    opts = " OPTIONS (lineSep '\\n')" if fmt == "text" else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name}{cols} USING {fmt}{opts}{parts} LOCATION {path_literal(path)}")
    if partition_cols:
        refresh_partitions(spark, qualified)
    return qualified


def refresh_partitions(spark: SparkSession, table: str) -> None:
    """Make every partition folder found under the table visible, and drop cached listings.

    New keys of a crawled table become columns when it is crawled again.
    """
    if spark.catalog.getTable(table).tableType == "VIEW":
        table = lines_table(table)
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def register_raw_text_table(
    spark: SparkSession, database: str, table: str, raw_path: str,
    partitions: str = "processing_date STRING, batch_id BIGINT",
) -> str | None:
    """Register landed JSON Lines as a table of text lines partitioned by date (text)
    and, for streamed landings, by micro-batch.

    Returns the table name, or None when the folder holds no data yet.
    """
    try:
        probe = spark.read.text(raw_path, lineSep="\n")
        if probe.isEmpty():
            log.warning("no table yet: %s holds no lines", raw_path)
            return None
    except AnalysisException:
        log.warning("no table yet: %s does not exist", raw_path)
        return None
    partition_cols = [p.strip().split()[0] for p in partitions.split(",")]
    return register_external_table(
        spark, database, table, raw_path, "text",
        schema=f"value STRING, {partitions}", partition_cols=partition_cols,
    )


def register_result_tables(spark: SparkSession, database: str, paths: dict[str, str]) -> list[str]:
    """Register each report folder as an unpartitioned Parquet table."""
    return [register_external_table(spark, database, table, path, "parquet") for table, path in paths.items()]


def table_columns(spark: SparkSession, tables: list[str]) -> DataFrame:
    """Column name, type and 1-based position of each table, from the catalog."""
    rows = []
    for qualified in tables:
        database, table = qualified.split(".", 1)
        for pos, col in enumerate(spark.catalog.listColumns(table, database), start=1):
            rows.append((table, col.name, col.dataType, pos))
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, data_type STRING, position INT")


def sql_over_catalog(spark: SparkSession, sql: str) -> DataFrame:
    """Run an analyst's SQL statement over the cataloged tables."""
    return spark.sql(sql)


def infer_raw_table(spark: SparkSession, path: str, database: str, table: str | None = None) -> DataFrame:
    """Crawl landed JSON Lines at ``path`` and register them as a table named after
    the folder (or ``table``); returns the inferred column listing.

    A repeated crawl adds new dates and new keys and widens types that changed."""
    from prodflow.plans.seeds import catalog_raw_folder

    name = table or path.rstrip("/").rsplit("/", 1)[-1]
    return catalog_raw_folder(spark, path, database, name)


def names_of_keys(columns: DataFrame, partitions: list[str]) -> dict[str, tuple[str, str]]:
    """The column name and type of each key in a column listing; keys of most records choose first."""
    taken, names = set(partitions), {}
    for r in columns.where(~F.col("is_partition")).orderBy(F.desc("records"), "column_name").collect():
        name, number = r.column_name, 1
        while name.lower() in taken:
            number += 1
            name = f"{r.column_name}_{number}"
        taken.add(name.lower())
        names[r.column_name] = name, r.data_type
    return names


def create_raw_table_from_columns(
    spark: SparkSession, database: str, table: str, raw_path: str, columns: DataFrame,
    with_batch_level: bool = False,
) -> str:
    """Register the raw folder with an inferred column listing as its columns.

    ``columns`` is the output of ``operators.audits.infer_columns``: one row per key
    (the listing is as small as the number of distinct keys).  The lines themselves
    become the table ``<table>_lines``, and ``table`` a view that reads each key from
    them.  A value that does not fit its column's type reads as null and its record
    stays.  Nested values are JSON text.  Lines that are not exactly one JSON object are
    no records.

    Column names ignore case while keys do not: of keys that differ only in case, the
    one of most records keeps its name and the others get a number (``company_2``).
    Streamed landings keep each micro-batch in a ``batch_id=N`` folder under its
    date; pass ``with_batch_level`` to register that level too.
    """
    partitions = ["processing_date", "batch_id"] if with_batch_level else ["processing_date"]
    lines = register_external_table(
        spark, database, lines_table(table), raw_path, "text", partition_cols=partitions,
        schema="value STRING, processing_date STRING" + (", batch_id BIGINT" if with_batch_level else ""),
    )
    spark_type = {"bigint": "BIGINT", "double": "DOUBLE", "boolean": "BOOLEAN"}
    fields = []
    for key, (name, data_type) in names_of_keys(columns, partitions).items():
        value = f"get(texts, array_position(keys, {path_literal(key)}) - 1)"
        if data_type in spark_type:
            value = f"try_cast({value} AS {spark_type[data_type]})"
        fields.append(f"{value} AS {quote_name(name)}")
    name = f"{quote_name(database)}.{quote_name(table)}"
    _make_way(spark, f"{database}.{table}")
    level, source = ", ".join(partitions), ".".join(map(quote_name, lines.split(".")))
    # A line is read as the first of two objects, the second of which holds a hash of the line: text that is
    # not exactly one object moves or loses the hash.  Exploding at most one record drops such lines while
    # parsing each once.  Keys are reversed, so that the last value of a repeated key is found first.
    seal = "CAST(xxhash64(value) AS STRING)"
    parsed = (f"from_json(concat('[', value, '\\n,{{\"\":\"', {seal}, '\"}}]'), 'array<map<string,string>>', "
              "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(fields + partitions)} FROM "
        f"(SELECT reverse(map_keys(recs[0])) AS keys, reverse(map_values(recs[0])) AS texts, {level} FROM "
        f"(SELECT explode(filter(array({parsed}), recs -> size(recs) = 2 AND recs[0] IS NOT NULL AND recs[1][''] = {seal})) AS recs, {level} FROM {source}))"
    )
    return f"{database}.{table}"
