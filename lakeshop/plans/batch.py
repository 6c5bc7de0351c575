"""The batch refresh and its steps: extract to landing CSV, landing to bronze,
bronze to silver, the star schema, publishing to the lake and a database,
plus checks and layout jobs over the snapshot tables.

Writes go under a fresh folder in the shared working folder unless an output
folder is given.  Reports are small frames built from per-table counts; the
counts come from ``observe`` on the write itself, so a table is read once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ..operators import quality as Q
from ..operators import star as S
from ..session import new_run_dir
from ..sources.jdbc import row_count_jdbc, write_jdbc
from ..sources.landing import parse_records, read_csv, source_of, write_csv
from ..sources.snapshot import conform, read_raw, read_table
from ..tables import LANDING_TABLES, SNAPSHOT_TABLES, table

EXTRACT_TABLES = ["sellers", "customers", "products", "shop_orders", "order_items", "payments",
                  "reasons"]
STAR_TABLES = ["dim_product", "dim_category", "dim_seller", "dim_customer", "dim_order_status",
               "dim_date", "dim_reason", "fact_sales", "fact_order_reason"]


def _snapshots(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in (names or SNAPSHOT_TABLES)}


def _write_counted(df: DataFrame, path: str, fmt: str = "parquet", **opts) -> int:
    """Overwrite ``path`` with ``df`` and return the rows written (one action)."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if fmt == "csv":
        write_csv(observed, path)
    else:
        observed.write.mode("overwrite").format(fmt).options(**opts).save(path)
    return int(obs.get.get("rows", 0))


def _report(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def _per_table(fn, names) -> list:
    """Run one step for every table as concurrent Spark jobs, results in order.

    The tables of a layer are independent, so their jobs share the cluster
    instead of waiting for each other; each step still isolates failures.
    """
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, min(len(names), 16))) as pool:
        return list(pool.map(fn, names))


# Checks.

def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_primary_keys(_snapshots(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_foreign_keys(_snapshots(spark, folder))


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_columns(_snapshots(spark, folder))


def check_order_rules(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_order_rules(read_table(spark, folder, "shop_orders"),
                               read_table(spark, folder, "payments"),
                               read_table(spark, folder, "reasons"))


def layer_census(spark: SparkSession, folder: str, names=None, fmt: str = "parquet") -> DataFrame:
    """Row count per table of a layer and a total; a table that cannot be
    opened or read to its end counts 0.

    A count alone would only read what files say about themselves, so the
    values of every column are read as well."""
    def count(n: str) -> tuple:
        try:
            df = read_raw(spark, folder, n, fmt)
            values = F.bit_xor(F.xxhash64(*(F.col(f"`{c}`") for c in df.columns))).alias("values")
            return (n, df.agg(F.count(F.lit(1)).alias("rows"), values).first()["rows"])
        except Exception:
            return (n, 0)

    counts = _per_table(count, names or SNAPSHOT_TABLES)
    return Q.layer_census([_report(spark, counts, "table_name string, row_count bigint")])


# Layers.

def bronze_to_silver(spark: SparkSession, folder: str, out: str | None = None,
                     names=None) -> DataFrame:
    """Copy each bronze table to silver unchanged, with all columns that it has; a
    table that fails is reported as failed with 0 rows and the rest still complete."""
    out = out or new_run_dir(spark, "silver")

    def copy(n: str) -> tuple:
        try:
            return (n, _write_counted(read_raw(spark, folder, n), f"{out}/{n}.parquet"), "ok")
        except Exception:
            return (n, 0, "failed")

    report = _per_table(copy, names or SNAPSHOT_TABLES)
    return _report(spark, report, "table_name string, rows_written bigint, status string")


def extract_to_landing(spark: SparkSession, folder: str, out: str, names=None) -> dict[str, int]:
    """Write each snapshot table in full as quoted landing CSV; returns rows written."""
    names = list(names or EXTRACT_TABLES)
    counts = _per_table(
        lambda n: _write_counted(read_table(spark, folder, n), f"{out}/{n}", fmt="csv"), names)
    return dict(zip(names, counts))


def snapshot_to_landing_csv(spark: SparkSession, folder: str, out: str | None = None,
                            names=None) -> DataFrame:
    """Extract tables to landing CSV and read them back under the declared schema;
    reports rows read back and rows that differ from the source (expected 0)."""
    out = out or new_run_dir(spark, "landing")
    names = names or EXTRACT_TABLES
    extract_to_landing(spark, folder, out, names)
    rows = []
    for n in names:
        src = read_table(spark, folder, n)
        back = read_csv(spark, f"{out}/{n}", table(n))
        differing = (src.exceptAll(back).select(F.count(F.lit(1))).scalar()
                     + back.exceptAll(src).select(F.count(F.lit(1))).scalar())
        rows.append(spark.range(1).select(
            F.lit(n).alias("table_name"),
            back.select(F.count(F.lit(1))).scalar().alias("rows_read_back"),
            differing.alias("rows_differing")))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def csv_to_bronze(spark: SparkSession, landing: str, out: str, names=None) -> DataFrame:
    """Read each table's landing CSV folder under its declared schema and write
    it as a bronze table, replacing what was there.  A table with no rows is
    written and reported as empty; a table that cannot be read is reported as failed; the
    other tables still load."""
    def load(n: str) -> tuple:
        try:
            rows = _write_counted(read_csv(spark, f"{landing}/{n}", table(n)), f"{out}/{n}.parquet")
            return (n, rows, "ok" if rows else "empty")
        except Exception:
            return (n, 0, "failed")

    report = _per_table(load, names or SNAPSHOT_TABLES)
    return _report(spark, report, "table_name string, loaded_rows bigint, status string")


def landing_to_bronze(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse landing CSV records into one typed bronze table per source table,
    quarantining records that do not parse; a header-only table is reported
    as empty and skipped, and one table's failure does not stop the others."""
    out = out or new_run_dir(spark, "bronze")
    records = (spark.read.parquet(f"{folder.rstrip('/')}/landing_records.parquet")
               .dropDuplicates(["file_name", "record_no"])
               .withColumn("source_table", source_of(F.col("file_name"))))
    # The names of the source tables present (a handful) decide which jobs run.
    sources = [r[0] for r in records.select("source_table").distinct().orderBy("source_table").collect()]

    def load(src: str) -> tuple:
        recs = records.where(F.col("source_table") == src)
        t = LANDING_TABLES.get(src)
        if t is None:
            return (src, 0, 0, "failed")
        try:
            rows, rejects = parse_records(recs, t)
            rejected = _write_counted(rejects, f"{out}/_rejects/{t.name}")
            if recs.where(F.col("record_no") > 0).isEmpty():
                return (src, 0, rejected, "empty")
            return (src, _write_counted(rows, f"{out}/{t.name}"), rejected, "ok")
        except Exception:
            return (src, 0, 0, "failed")

    report = _per_table(load, sources)
    return _report(spark, report,
                   "source_table string, loaded_rows bigint, rejected_records bigint, status string")


# The star schema from a layer of tables.

def build_star(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The nine star tables from the ten operational tables."""
    t = tables
    return {
        "dim_product": S.dim_product(t["products"]),
        "dim_category": S.dim_category(t["categories"]),
        "dim_seller": S.dim_seller(t["sellers"]),
        "dim_customer": S.dim_customer(t["customers"]),
        "dim_order_status": S.dim_order_status(t["order_statuses"]),
        "dim_date": S.dim_date(t["shop_orders"]),
        "dim_reason": S.dim_reason(t["reasons"]),
        "fact_sales": S.fact_sales(t["order_items"], t["shop_orders"], t["products"], t["payments"]),
        "fact_order_reason": S.fact_order_reason(t["reasons"], t["shop_orders"], t["order_items"],
                                                 t["products"]),
    }


def warehouse_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Extract -> landing CSV -> bronze -> silver -> star, each step writing its
    layer; reports the row count of each star table.  Rerunning with the
    same ``out`` replaces every layer."""
    out = out or new_run_dir(spark, "refresh")
    names = list(SNAPSHOT_TABLES)
    extract_to_landing(spark, folder, f"{out}/landing", names)
    bronze = csv_to_bronze(spark, f"{out}/landing", f"{out}/bronze", names).collect()
    failed = [r.table_name for r in bronze if r.status == "failed"]
    if failed:
        raise RuntimeError(f"bronze load failed for {failed}; later steps not run")
    _per_table(lambda n: _write_counted(read_raw(spark, f"{out}/bronze", n),
                                        f"{out}/silver/{n}.parquet"), names)
    star = build_star({n: read_table(spark, f"{out}/silver", n) for n in names})
    counts = _per_table(lambda name: _write_counted(star[name], f"{out}/star/{name}"), star)
    return _report(spark, list(zip(star, counts)), "table_name string, row_count bigint")


def publish_warehouse(spark: SparkSession, folder: str, jdbc_url: str | None = None,
                      out: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Write each star table to the lake, then to a database from the lake copy,
    replacing earlier contents; reports both row counts read back.

    Without ``jdbc_url`` an in-process Derby database is used, which only
    this application's JVM can see.
    """
    out = out or new_run_dir(spark, "publish")
    url = jdbc_url or f"jdbc:derby:memory:{out.rsplit('/', 1)[-1]};create=true"
    props = jdbc_properties or {}
    star = build_star(_snapshots(spark, folder))

    def publish(name: str) -> tuple:
        lake = f"{out}/{name}"
        star[name].write.mode("overwrite").parquet(lake)
        stored = spark.read.parquet(lake)
        write_jdbc(stored, url, name.upper(), props)
        return (name, stored.count(), row_count_jdbc(spark, url, name.upper(), props).first()[0])

    rows = _per_table(publish, star)
    return _report(spark, rows, "table_name string, lake_rows bigint, database_rows bigint")


def rewrite_clustered(df: DataFrame, path: str, cluster_by: list, max_files: int = 64) -> None:
    """Rewrite a table into at most ``max_files`` files, range-clustered on the
    given columns so that rows sharing their values lie together.  A value
    that holds a large share of rows is split across files by the later
    columns rather than landing in one file."""
    (df.repartitionByRange(max_files, *cluster_by).sortWithinPartitions(*cluster_by)
     .write.mode("overwrite").parquet(path))


def rewrite_in_grid(df: DataFrame, path: str, columns: list[str], max_files: int = 64) -> None:
    """Rewrite a table into at most ``max_files`` files, so that a filter on any
    one of ``columns`` can skip most of them.

    Each column is cut into ranges of about equally many rows, and a file holds
    the rows of one range of every column.  A value never spans two ranges, so
    a very frequent one makes larger files, not more to read.  Size
    ``max_files`` for the files that the readers want.
    """
    ranges = max(1, int(max_files ** (1 / len(columns)) + 1e-9))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = df.agg(*(F.percentile_approx(c, shares or [1.0]).alias(c) for c in columns)).first()
    place = F.lit(0)
    for c in columns:
        cuts = sorted(set(bounds[c] or [])) if shares else []
        place = place * ranges + sum((F.coalesce(F.col(c) > b, F.lit(False)).cast("int") for b in cuts), F.lit(0))
    (df.withColumn("grid_cell", place).repartition(max_files, "grid_cell").sortWithinPartitions("grid_cell", *columns)
     .write.mode("overwrite").partitionBy("grid_cell").parquet(path))


def read_shares(stored: DataFrame, columns: list[str]) -> DataFrame:
    """For each of some columns, the share of a table's files that a filter on one
    value must read, going by the files' least and greatest values: the mean
    over the column's values.  Beside it stand the table's rows and files."""
    spans = [f(c).alias(f"{side}_{c}") for c in columns for side, f in (("low", F.min), ("high", F.max))]
    files = stored.groupBy(F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("rows"), *spans)
    totals = files.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("files")).first()

    def share(c: str) -> tuple:
        values = stored.select(F.col(c).alias("value")).where("value is not null").distinct()
        # One row a file: as small as the listing of the table's folder.
        read = values.join(F.broadcast(files), F.col("value").between(F.col(f"low_{c}"), F.col(f"high_{c}")))
        found = read.agg(F.count(F.lit(1)).alias("reads"), F.count_distinct("value").alias("distinct")).first()
        return (c, totals.rows, totals.files, found.reads / found.distinct / totals.files if found.distinct else None)

    return _report(stored.sparkSession, _per_table(share, columns),
                   "filter_column string, row_count bigint, files bigint, read_share double")


def optimize_fact_sales(spark: SparkSession, folder: str, out: str | None = None, max_files: int = 64) -> DataFrame:
    """Store the sales fact so that reports by order date and reports by product each
    skip most files, and report how much of it a filter still reads."""
    out, columns = out or new_run_dir(spark, "fact_sales"), ["order_date_key", "product_id"]
    sales = build_star(_snapshots(spark, folder))["fact_sales"]
    rewrite_in_grid(sales, out, columns, max_files)
    return read_shares(spark.read.schema(sales.schema).parquet(out), columns)


def rewrite_clustered_order_items(spark: SparkSession, folder: str, out: str | None = None,
                                  max_files: int = 64) -> DataFrame:
    """order_items rewritten clustered by product and order date; rows unchanged."""
    out = out or new_run_dir(spark, "clustered")
    items = read_table(spark, folder, "order_items")
    rewrite_clustered(items, out, [F.col("product_id"), F.col("created_at").cast("date"),
                                   F.col("order_item_id")], max_files)
    return conform(spark.read.parquet(out), SNAPSHOT_TABLES["order_items"])
