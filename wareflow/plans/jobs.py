"""Composite jobs: extract to landing, load into the raw zone, build the processed
zone, and the whole refresh.

State lives in a :class:`~wareflow.sources.warehouse.Warehouse`: the raw, processed
and control zones are versioned tables and every landing run has its own folder
under ``<root>/landing/<run_id>/``.  A refresh records its progress with marker files
in that folder: ``_LANDED`` once every batch landed, ``_LOADED_<table>`` per merged
raw table, ``_KEYS_<table>`` pointing at the keys each batch held, ``_LOADED`` once
the marks moved, and ``_BUILT`` once the processed zone reflects the run.  So a run
that stops at any point resumes without losing a batch row or applying one twice,
marks move only after the raw tables they cover are committed, and the next build
still picks up the changes of a run that stopped before its own build.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareflow.model import (
    CONTROL_ZONE,
    INCREMENTAL_PARENTS,
    LOAD_MARKS,
    PROCESSED_TABLES,
    PROCESSED_ZONE,
    QUALITY_RULES_SCHEMA,
    RAW_TABLES,
    SOURCE_TABLES,
    RAW_ZONE,
    TableSpec,
)
from wareflow.operators import watermarks
from wareflow.operators.changes import changed_rows, differing_months, in_months
from wareflow.operators.incremental import child_past_mark, mark_text, past_mark
from wareflow.operators.clean import all_present
from wareflow.operators.joins import split_by_keys
from wareflow.operators.merge import upsert
from wareflow.operators.quality import RULE_REPORT_SCHEMA, read_rules, run_rules
from wareflow.plans import star
from wareflow.sources import fs
from wareflow.sources.landing import LandedBatch, landing_frame, preview, read_exact, read_landing, write_exact, write_landing
from wareflow.sources.monthly import COMPRESSION, month_of
from wareflow.sources.tables import table_path
from wareflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


# Tables that can be stored by month, and their date.  That of the raw tables is insert-only,
# so a row never changes month.
MONTH_PARTITIONED = {"order_headers": "orderDate", "order_lines": "orderDate", "fact_sales": "orderDate"}


def open_warehouse(spark: SparkSession, root: str, inputs: str | None = None,
                   month_partitions: bool = False) -> Warehouse:
    """A warehouse under ``root`` whose raw and control tables start, until first
    written, from the Parquet tables in the ``inputs`` folder.  With
    ``month_partitions`` the raw order tables and the sales fact are stored by order month,
    so each merge rewrites only the months its batch touches instead of the whole table."""
    origins = {}
    if inputs is not None:
        for name in SOURCE_TABLES:
            origins[(RAW_ZONE, name)] = table_path(inputs, name)
        origins[(CONTROL_ZONE, "load_marks")] = table_path(inputs, "load_marks")
        origins[(CONTROL_ZONE, "quality_rules")] = table_path(inputs, "quality_rules")
    schemas = {**{n: s.schema for n, s in SOURCE_TABLES.items()},
               **{n: s.schema for n, s in PROCESSED_TABLES.items()},
               "load_marks": LOAD_MARKS.schema, "quality_rules": QUALITY_RULES_SCHEMA}
    return Warehouse(spark, root, origins, schemas, MONTH_PARTITIONED if month_partitions else None)


# ---------------------------------------------------------------- extract

@dataclass
class Extract:
    """A landed extract: where it is, its row count, the mark before and after."""

    table: str
    landing: LandedBatch
    cursor: str | None
    old_mark: dt.date | None
    new_mark: str | None


def extract_rows(table: str, source: Mapping[str, DataFrame], control: DataFrame,
                 load_type: str = "incremental", lookback_days: int = 0):
    """The rows an extract of ``table`` takes, with its cursor column and mark.

    Full loads take every row.  Incremental loads filter on the control table's
    cursor column past the stored mark; a child table without a cursor of its own is
    joined to its parent and filtered on the parent's cursor."""
    df = source[table]
    if load_type != "incremental":
        return df, None, None
    cursor, mark = watermarks.lookup(control, table, "incremental")
    if table in INCREMENTAL_PARENTS:
        parent, key, parent_cursor = INCREMENTAL_PARENTS[table]
        rows = child_past_mark(df, source[parent], key, parent_cursor, mark)
        if lookback_days:
            raise ValueError("lookback is not supported for child extracts")
        return rows, parent_cursor, mark
    return past_mark(df, cursor, mark, lookback_days), cursor, mark


def extract_to_landing(
    spark: SparkSession,
    wh: Warehouse,
    table: str,
    source: Mapping[str, DataFrame],
    load_type: str = "incremental",
    run_id: str | None = None,
    store_mark: bool = True,
    compressed: bool = False,
) -> Extract:
    """Extract ``table`` (full or past its mark), land it as CSV (``compressed`` or plain) in
    a new run folder and, after a non-empty incremental landing, store the new mark (unless
    ``store_mark`` is False, for callers that store it once the batch is loaded).

    The new mark is the greatest cursor value among the rows actually landed,
    observed during the landing write (no second scan of a source that may change)."""
    control = wh.read(CONTROL_ZONE, "load_marks")
    rows, cursor, mark = extract_rows(table, source, control, load_type)
    folder = f"{wh.root}/landing/{run_id or new_run_id()}/{table}"
    if run_id:  # a resumed run may hold what an attempt that stopped has landed
        folder = f"{folder}/{new_run_id()}"
    landed = write_landing(rows, folder, cursor, compressed)
    new_mark = None
    if load_type == "incremental" and landed.rows > 0:
        new_mark = mark_text(landed.max_cursor)
        if store_mark:
            wh.write(CONTROL_ZONE, "load_marks", watermarks.advance(control, {table: new_mark}))
    log.info("extract %s (%s): %d row(s) to %s, mark %s -> %s",
             table, load_type, landed.rows, landed.path, mark, new_mark)
    return Extract(table, landed, cursor, mark, new_mark)


def extract_changed_months(spark: SparkSession, wh: Warehouse, table: str, source: DataFrame) -> Extract:
    """Land every month of ``source`` that differs from the raw table, unchanged rows of
    these months included.  Finds changes of old rows, which no mark on dates can show;
    stored marks stay as they are.  The landed batch loads like any other."""
    spec = SOURCE_TABLES[table]
    months = differing_months(source.select(*spec.columns), wh.read(RAW_ZONE, table), spec.cursor)
    log.info("extract %s: %d month(s) differ from the raw table", table, len(months))
    rows = source.select(*spec.columns).where(in_months(spec.cursor, months))
    _, mark = watermarks.lookup(wh.read(CONTROL_ZONE, "load_marks"), table, "incremental")
    landed = write_landing(rows, f"{wh.root}/landing/{new_run_id()}/{table}", spec.cursor)
    return Extract(table, landed, spec.cursor, mark, None)


# ---------------------------------------------------------------- load

def merge_into_raw(target: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """The raw table after upserting ``batch``: the batch cut to its smallest row per
    key, update columns overwritten, insert-only columns kept, nothing deleted."""
    return upsert(target, batch, spec.keys, spec.update_columns, spec.merge_order, on_duplicate="first")


def merge_batch_into_raw(spark: SparkSession, wh: Warehouse, table: str, batch: DataFrame,
                         tag: str | None = None) -> str:
    """Upsert ``batch`` into raw table ``table`` and commit the result; returns the
    new version's path.

    For a month-partitioned table only the months that can change are read and
    rewritten: the months of the target rows whose key the batch holds (the date is
    insert-only, so they stay in their month) and the months of the batch's own rows
    (where new rows land).  The list of months is small: at most one per month of data."""
    spec = SOURCE_TABLES[table]
    if not wh.stored_by_month(RAW_ZONE, table):
        exists = wh.exists(RAW_ZONE, table)
        target = wh.read(RAW_ZONE, table) if exists else spark.createDataFrame([], spec.schema)
        if not exists or spec.cursor is None:
            return wh.write(RAW_ZONE, table, merge_into_raw(target, batch, spec), tag=tag)
        # Batches of a table with a cursor hold what is new; others hold the whole table.
        touched, untouched = split_by_keys(target, batch, spec.keys)
        return wh.write(RAW_ZONE, table, merge_into_raw(touched, batch, spec).unionByName(untouched), tag=tag)
    keys = list(spec.keys)
    month = month_of(wh.month_partitioned[table]).alias("month")
    target = wh.read(RAW_ZONE, table)
    held = batch.where(all_present(keys)).select(*keys)
    matched = split_by_keys(target, held, keys)[0].join(held, keys, "left_semi").select(month)
    months = sorted({r["month"] for r in matched.unionByName(batch.select(month)).distinct().collect()},
                    key=lambda m: (m is None, m or ""))
    touched, untouched = split_by_keys(wh.read(RAW_ZONE, table, months=months), held, keys)
    log.info("%s: rewriting %d month(s) of the raw table", table, len(months))
    return wh.write(RAW_ZONE, table, merge_into_raw(touched, batch, spec), tag=tag, months=months, staying=untouched)


def load_raw_table(spark: SparkSession, wh: Warehouse, table: str, landing_path: str,
                   tag: str | None = None) -> DataFrame:
    """Load a landed CSV batch into the raw table: read it by position with the
    table's schema (failing on a malformed record), log a preview, merge, commit
    (the new version tagged with ``tag``)."""
    spec = SOURCE_TABLES[table]
    batch = read_landing(spark, landing_path, spec.schema)
    preview(spark, landing_path)
    merge_batch_into_raw(spark, wh, table, batch, tag=tag)
    return wh.read(RAW_ZONE, table)


# ---------------------------------------------------------------- build

BUILD_INPUTS = {
    "dim_customers": ("customers",),
    "dim_products": ("products", "product_lines"),
    "fact_sales": ("order_headers", "order_lines"),
}


def _build(spark: SparkSession, name: str, inputs: Mapping[str, DataFrame], cleaning: Mapping[str, str]) -> DataFrame:
    """Processed table ``name`` from raw ``inputs``, each cleaned by its query in ``cleaning``
    or else as usual."""
    if name not in BUILD_INPUTS:
        raise ValueError(f"unknown processed table {name!r}; expected one of {sorted(BUILD_INPUTS)}")
    if unknown := set(cleaning) - set(inputs):
        raise ValueError(f"{name} is not built from {sorted(unknown)}")
    if cleaning:
        for table, df in inputs.items():
            df.createOrReplaceTempView(table)
    cleaned = {t: spark.sql(cleaning[t]) if t in cleaning else star.cleaned(t, df) for t, df in inputs.items()}
    # A query's columns may have narrower types than the table's, such as none for NULL.
    return star.assemble(name, cleaned).select(*(F.col(f.name).cast(f.dataType) for f in PROCESSED_TABLES[name].schema))


def in_own_session(wh: Warehouse) -> Warehouse:
    """The same warehouse seen from a new session with the same settings but no views."""
    own = wh.spark.newSession()
    for name, value in wh.spark.conf.getAll.items():
        if own.conf.isModifiable(name) and own.conf.get(name, None) != value:
            own.conf.set(name, value)
    return Warehouse(own, wh.root, wh.origins, wh.schemas, wh.month_partitioned)


def rule_set(wh: Warehouse) -> DataFrame | None:
    try:
        return wh.read(CONTROL_ZONE, "quality_rules")
    except Exception as exc:
        log.warning("quality rules unavailable: %s", exc)
        return None


def _rules_for(rules: DataFrame | None, tables, stage: str) -> DataFrame | None:
    if rules is None:
        return None
    return rules.where((F.col("stage") == stage) & F.col("table_name").isin(list(tables)))


def _report(spark: SparkSession, rules: DataFrame | None, views: Mapping[str, DataFrame]) -> DataFrame:
    if rules is None:
        log.warning("no quality rule set: checks skipped")
        return spark.createDataFrame([], RULE_REPORT_SCHEMA)
    return run_rules(spark, rules, views)


# What a change to a raw table can touch in each processed table: for every raw table
# that feeds it, the column of that raw table that names the processed rows to rebuild
# and the raw tables to narrow to those rows.
AFFECTED_BY = {
    "dim_customers": {"customers": "customerNumber"},
    "dim_products": {"products": "productCode"},
    "fact_sales": {"order_headers": "orderNumber", "order_lines": "orderNumber"},
}


def affected_inputs(name: str, inputs: Mapping[str, DataFrame],
                    changed: Mapping[str, DataFrame]) -> dict[str, DataFrame] | None:
    """The raw inputs of ``name`` narrowed to the rows a batch can have changed, or
    None when only a full build is safe.

    A processed row depends only on raw rows sharing its key (customer, product) or
    its order number (fact).  A raw merge changes only rows whose key is in the batch
    (null-key rows it appends are dropped by cleaning), so rebuilding the keys the
    batch names and upserting them gives the same table as a full build.  A change to
    a raw input without a key mapping here (product lines) needs a full build."""
    touched = [t for t in BUILD_INPUTS[name] if t in changed]
    if not touched:
        return {}
    if any(t not in AFFECTED_BY[name] for t in touched):
        return None
    column = next(iter(AFFECTED_BY[name].values()))
    keys = None
    for t in touched:
        k = changed[t].select(AFFECTED_BY[name][t]).where(F.col(AFFECTED_BY[name][t]).isNotNull())
        k = k.withColumnRenamed(AFFECTED_BY[name][t], column)
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.distinct()
    # Inputs keyed by the column are narrowed; lookups (product lines) stay whole.
    return {t: split_by_keys(df, keys, [column])[0].join(keys, column, "left_semi") if column in df.columns else df
            for t, df in inputs.items()}


def replace_changed_months(spark: SparkSession, wh: Warehouse, name: str, built: DataFrame) -> None:
    """Upsert ``built`` into a processed table stored by month, writing again only months with
    rows that change.  A row whose date changed leaves its old month.  The changed rows are
    kept apart, see :func:`published_changes`."""
    spec = PROCESSED_TABLES[name]
    date = wh.month_partitioned[name]
    path = f"{wh.root}/changes/{name}/{new_run_id()}"
    changed_rows(wh.read(PROCESSED_ZONE, name), built.select(*spec.columns), spec.keys, [date]).write.parquet(path, compression=COMPRESSION)
    changes = spark.read.parquet(path)
    moved_from = changes.where("change = 'changed'").select(month_of(f"previous_{date}"))
    months = [r[0] for r in changes.select(month_of(date)).union(moved_from).distinct().collect()]
    log.info("%s: rewriting %d month(s)", name, len(months))
    if months:
        touched, untouched = split_by_keys(wh.read(PROCESSED_ZONE, name, months), changes, spec.keys)
        kept = touched.join(changes.select(*spec.keys), list(spec.keys), "left_anti")
        wh.write(PROCESSED_ZONE, name, kept.select(*spec.columns).unionByName(changes.select(*spec.columns)), months=months,
                 staying=untouched)


def published_changes(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame | None:
    """What the last update of a processed table stored by month added or changed: its rows
    with ``change`` and their previous date.  None before the first update.

    Putting these rows into the table as it was, by key, gives the table as it is.  An update
    that stopped and was repeated may publish the same rows twice."""
    base = f"{wh.root}/changes/{name}"
    complete = [r for r in fs.list_names(spark, base) if fs.exists(spark, f"{base}/{r}/_SUCCESS")]
    return spark.read.parquet(f"{base}/{complete[-1]}") if complete else None


def update_processed_table(spark: SparkSession, wh: Warehouse, name: str,
                           changed: Mapping[str, DataFrame] | None = None,
                           inputs: Mapping[str, DataFrame] | None = None,
                           cleaning: Mapping[str, str] | None = None) -> DataFrame:
    """Bring processed table ``name`` up to date with the raw zone and commit it.

    The first time (no table yet) it is built from the whole raw zone.  Afterwards,
    with ``changed`` (keys of the batches merged since the last build, by raw table),
    only the rows those keys can affect are rebuilt and upserted; without it the whole
    table is rebuilt and upserted by key.  Returns the committed table."""
    cleaning = cleaning or {}
    spec = PROCESSED_TABLES[name]
    if inputs is None:
        inputs = {t: wh.read(RAW_ZONE, t) for t in BUILD_INPUTS[name]}
    exists = wh.exists(PROCESSED_ZONE, name)
    narrowed = affected_inputs(name, inputs, changed) if exists and changed is not None and not cleaning else None
    if narrowed == {}:
        log.info("%s: no input changed; kept as it is", name)
        built = None
    elif wh.stored_by_month(PROCESSED_ZONE, name):
        built = None
        replace_changed_months(spark, wh, name, _build(spark, name, inputs if narrowed is None else narrowed, cleaning))
    elif narrowed is not None:
        log.info("%s: rebuilding the rows the batches touched", name)
        built = upsert(wh.read(PROCESSED_ZONE, name), _build(spark, name, narrowed, {}), spec.keys, spec.update_columns,
                       on_duplicate="unique", unique_target=True, partial=name == "fact_sales")
    elif exists:
        built = upsert(wh.read(PROCESSED_ZONE, name), _build(spark, name, inputs, cleaning), spec.keys, spec.update_columns,
                       on_duplicate="unique", unique_target=True)
    else:
        built = _build(spark, name, inputs, cleaning)
    if built is not None:
        wh.write(PROCESSED_ZONE, name, built)
    return wh.read(PROCESSED_ZONE, name)


def build_processed_table(spark: SparkSession, wh: Warehouse, name: str,
                          rules: DataFrame | None = None,
                          changed: Mapping[str, DataFrame] | None = None,
                          cleaning: Mapping[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Build one processed table from the current raw zone and upsert it into the
    processed zone by key (into an empty table the first time).

    With ``changed`` (the batches just merged into the raw zone, by raw table name)
    and an existing processed table, only the rows those batches can affect are
    rebuilt and upserted: the work then follows the batch, not the warehouse.  The
    table's "before" rules run on its raw inputs and its "after" rules on the
    committed result; findings are reported, never raised.  Returns the committed
    table and the report.

    ``cleaning`` maps raw tables to SQL that replaces their built-in cleaning.  It names raw
    tables by their plain names and returns the columns that the built-in cleaning returns,
    one row per key.  Such a build runs in a session of its own, so that these names cannot
    meet the caller's views or those of another build."""
    if cleaning:
        wh = in_own_session(wh)
        spark = wh.spark
        rules = None if rules is None else rule_set(wh)
    inputs = {t: wh.read(RAW_ZONE, t) for t in BUILD_INPUTS[name]}
    before = _report(spark, _rules_for(rules, inputs, "before"), inputs)
    result = update_processed_table(spark, wh, name, changed, inputs, cleaning)
    after = _report(spark, _rules_for(rules, [name], "after"), {name: result})
    return result, before.unionByName(after)


# ---------------------------------------------------------------- refresh

@dataclass
class RefreshResult:
    run_id: str
    fact_sales: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    report: DataFrame


def land_staged_batches(spark: SparkSession, wh: Warehouse, batches: Mapping[str, DataFrame],
                        run_id: str | None = None, batch_id: str | None = None) -> str:
    """Land every staged batch (keyed by raw table name) in a new run folder as typed
    Parquet, recording each batch's greatest cursor value, then mark the run landed.
    ``batch_id`` is the caller's name for these batches, kept with the run.

    Staged batches are already typed staging tables, so they land losslessly; the run
    folder is what a resumed refresh loads from."""
    run_id = run_id or new_run_id()
    run = f"{wh.root}/landing/{run_id}"

    def land(table: str) -> tuple[str, dict]:
        spec = SOURCE_TABLES[table]
        landed = write_exact(batches[table].select(*spec.columns), f"{run}/{table}", spec.cursor)
        return table, {"rows": landed.rows, "max_cursor": mark_text(landed.max_cursor)}

    with ThreadPoolExecutor(max_workers=4) as pool:
        info = dict(pool.map(land, list(batches)))
    for name, rows in landing_preview(spark, run, info).items():
        log.info("refresh %s: first lines of %s: %s", run_id, name, rows)
    earlier = batch_run(spark, wh, batch_id)
    if batch_id is not None:
        fs.touch(spark, f"{wh.root}/batches/{quote(batch_id, safe='')}", run_id)
    fs.touch(spark, f"{run}/_LANDED", json.dumps(info))
    if earlier is not None and not fs.exists(spark, f"{wh.root}/landing/{earlier}/_LOADED"):
        leave(spark, wh, earlier)  # the same batch was landed before, and must be loaded once
    log.info("refresh %s: landed %s", run_id, info)
    return run_id


def landing_preview(spark: SparkSession, run: str, tables) -> dict[str, list]:
    """A header and the first four records of each landed batch, as landing text."""
    out = {}
    for table in tables:
        rows = landing_frame(read_exact(spark, f"{run}/{table}", SOURCE_TABLES[table].schema)).take(4)
        out[table] = [SOURCE_TABLES[table].columns, *(list(r) for r in rows)]
    return out


def leave(spark: SparkSession, wh: Warehouse, run_id: str) -> None:
    """Never load what is left of this run."""
    log.warning("leaving landed run %s behind", run_id)
    fs.touch(spark, f"{wh.root}/landing/{run_id}/_LEFT")


def pending_runs(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Runs that were landed but not completely loaded, oldest first, without those that
    a caller chose to leave behind."""
    base = f"{wh.root}/landing"
    return [r for r in fs.list_names(spark, base)
            if fs.exists(spark, f"{base}/{r}/_LANDED")
            and not any(fs.exists(spark, f"{base}/{r}/{end}") for end in ("_LOADED", "_LEFT"))]


def batch_run(spark: SparkSession, wh: Warehouse, batch_id: str | None) -> str | None:
    """The run that landed the batches which the caller named ``batch_id``, if it got as
    far as landing all of them."""
    marker = f"{wh.root}/batches/{quote(batch_id or '', safe='')}"
    if batch_id is None or not fs.exists(spark, marker):
        return None
    run_id = fs.read_text(spark, marker).strip()
    return run_id if fs.exists(spark, f"{wh.root}/landing/{run_id}/_LANDED") else None


def load_landed_run(spark: SparkSession, wh: Warehouse, run_id: str) -> None:
    """Merge every batch of a landed run into its raw table, then advance the marks.

    Raw tables are merged concurrently (they are independent); each commit is
    recorded so a resumed run skips tables it already merged.  Marks of the
    incremental tables advance only once every raw table of the run is committed."""
    run = f"{wh.root}/landing/{run_id}"
    info = json.loads(fs.read_text(spark, f"{run}/_LANDED"))

    def merge_one(table: str) -> None:
        if fs.exists(spark, f"{run}/_LOADED_{table}"):
            log.info("refresh %s: %s already merged", run_id, table)
        elif wh.has_tag(RAW_ZONE, table, run_id):
            # The merge committed but the run stopped before recording it.
            fs.touch(spark, f"{run}/_LOADED_{table}", wh.current_path(RAW_ZONE, table))
        else:
            spec = SOURCE_TABLES[table]
            batch = read_exact(spark, f"{run}/{table}", spec.schema)
            path = merge_batch_into_raw(spark, wh, table, batch, tag=run_id)
            fs.touch(spark, f"{run}/_LOADED_{table}", path)
        batch_keys(spark, run, table)

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(merge_one, list(info)))
    control = wh.read(CONTROL_ZONE, "load_marks")
    incremental = {r["table_name"] for r in control.where(F.col("load_column").isNotNull()).collect()}
    new_marks = {t: i["max_cursor"] for t, i in info.items() if t in incremental and i["rows"] > 0}
    if new_marks:
        wh.write(CONTROL_ZONE, "load_marks", watermarks.advance(control, new_marks))
    fs.touch(spark, f"{run}/_LOADED", json.dumps(new_marks))


def batch_keys(spark: SparkSession, run: str, table: str) -> DataFrame:
    """The distinct keys of a landed batch, written once beside the run's markers so
    they outlive the batch itself."""
    spec = SOURCE_TABLES[table]
    path = fs.write_once(spark, f"{run}/_KEYS_{table}", f"{run}/_keys/{table}",
                         lambda p: read_exact(spark, f"{run}/{table}", spec.schema)
                         .select(*spec.keys).distinct().write.parquet(p))
    return spark.read.parquet(path)


def unbuilt_runs(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Runs merged into the raw zone whose changes have not reached the processed zone."""
    base = f"{wh.root}/landing"
    return [r for r in fs.list_names(spark, base)
            if fs.exists(spark, f"{base}/{r}/_LOADED") and not fs.exists(spark, f"{base}/{r}/_BUILT")]


def changed_keys(spark: SparkSession, wh: Warehouse, runs: list[str]) -> dict[str, DataFrame] | None:
    """Keys each raw table received in ``runs``, by raw table; None (rebuild in full)
    when a run did not record its keys."""
    out: dict[str, DataFrame] = {}
    for run_id in runs:
        run = f"{wh.root}/landing/{run_id}"
        if not fs.exists(spark, f"{run}/_LANDED"):
            return None
        for table in json.loads(fs.read_text(spark, f"{run}/_LANDED")):
            marker = f"{run}/_KEYS_{table}"
            if not fs.exists(spark, marker):
                return None
            keys = spark.read.parquet(fs.read_text(spark, marker).strip())
            out[table] = keys if table not in out else out[table].unionByName(keys)
    return out


def purge_staging(spark: SparkSession, wh: Warehouse, run_id: str) -> None:
    """Empty the staging area of a fully loaded run: delete the batch folders this
    process landed for it, keeping the run's marker files as its record.  Only call
    this for a run landed by the same process."""
    run = f"{wh.root}/landing/{run_id}"
    if not fs.exists(spark, f"{run}/_LOADED"):
        raise RuntimeError(f"run {run_id} is not loaded; its staging area stays")
    for name in fs.list_names(spark, run):
        if not name.startswith("_"):
            fs.delete(spark, f"{run}/{name}")


def load_from_source(spark: SparkSession, wh: Warehouse, source: Mapping[str, DataFrame],
                     resume: bool = True) -> RefreshResult:
    """The data flow from source tables: extract each raw table (past its mark when
    it has a cursor, in full otherwise) to compressed CSV landing in one run folder, load each
    landed batch into the raw zone, store the new marks once the raw tables are
    committed, then build the processed zone.

    ``source`` maps raw table names (and ``order_headers`` for the order-lines child
    extract) to the source DataFrames.  With ``resume``, a run that stopped before its
    marks were stored is finished from what it already landed: landed batches are
    loaded rather than extracted again, and raw tables it already merged are skipped.
    Only the newest run is resumed; older ones are never loaded after a newer one."""
    base = f"{wh.root}/landing"
    stopped = [r for r in fs.list_names(spark, base) if fs.exists(spark, f"{base}/{r}/_FROM_SOURCE")
               and not any(fs.exists(spark, f"{base}/{r}/{end}") for end in ("_LOADED", "_LEFT"))]
    if resume and stopped:
        run_id = stopped.pop()
        log.info("load from source: resuming run %s", run_id)
    else:
        run_id = new_run_id()
        fs.touch(spark, f"{base}/{run_id}/_FROM_SOURCE")
    # Marks had not moved, so this run extracts all that older ones did, in a newer state.
    for older in stopped:
        leave(spark, wh, older)
    run = f"{base}/{run_id}"
    control = wh.read(CONTROL_ZONE, "load_marks")
    incremental = {r["table_name"] for r in control.where(F.col("load_column").isNotNull()).collect()}

    def extract_and_load(table: str) -> str | None:
        marker = f"{run}/_EXTRACTED_{table}"
        if fs.exists(spark, marker):
            info = json.loads(fs.read_text(spark, marker))
        else:
            load_type = "incremental" if table in incremental else "full"
            ex = extract_to_landing(spark, wh, table, source, load_type, run_id=run_id, store_mark=False,
                                    compressed=True)
            info = {"path": ex.landing.path, "new_mark": ex.new_mark}
            fs.touch(spark, marker, json.dumps(info))
        if not fs.exists(spark, f"{run}/_LOADED_{table}") and not wh.has_tag(RAW_ZONE, table, run_id):
            load_raw_table(spark, wh, table, info["path"], tag=run_id)
        fs.touch(spark, f"{run}/_LOADED_{table}")
        return info["new_mark"]

    with ThreadPoolExecutor(max_workers=len(RAW_TABLES)) as pool:
        marks = dict(zip(RAW_TABLES, pool.map(extract_and_load, list(RAW_TABLES))))
    new_marks = {t: m for t, m in marks.items() if m is not None}
    if new_marks:
        wh.write(CONTROL_ZONE, "load_marks", watermarks.advance(wh.read(CONTROL_ZONE, "load_marks"), new_marks))
    fs.touch(spark, f"{run}/_LOADED", json.dumps(new_marks))
    result = build_processed_zone(spark, wh)
    for done in unbuilt_runs(spark, wh):
        fs.touch(spark, f"{base}/{done}/_BUILT")
    result.run_id = run_id
    return result


def load_rules(spark: SparkSession, wh: Warehouse, path: str) -> DataFrame | None:
    """Make the rules of a JSON file the warehouse's rule table and return it; None, with a
    warning, if the file cannot be read.  The stored rules then stay as they are."""
    try:
        wh.write(CONTROL_ZONE, "quality_rules", read_rules(spark, path))
    except Exception as exc:
        log.warning("rule file %s is unreadable: %s", path, exc)
        return None
    return wh.read(CONTROL_ZONE, "quality_rules")


def build_processed_zone(spark: SparkSession, wh: Warehouse,
                         changed: Mapping[str, DataFrame] | None = None, rule_file: str | None = None) -> RefreshResult:
    """Build both dimensions (concurrently: they share nothing) and then the fact.
    ``changed`` narrows rebuilds of existing tables to what the batches touched.  Rules are
    the stored ones, or those of ``rule_file``, which replace them; if that file cannot be
    read, there are no checks."""
    rules = rule_set(wh) if rule_file is None else load_rules(spark, wh, rule_file)
    with ThreadPoolExecutor(max_workers=2) as pool:
        cust = pool.submit(build_processed_table, spark, wh, "dim_customers", rules, changed)
        prod = pool.submit(build_processed_table, spark, wh, "dim_products", rules, changed)
        (dim_c, rep_c), (dim_p, rep_p) = cust.result(), prod.result()
    fact, rep_f = build_processed_table(spark, wh, "fact_sales", rules, changed)
    return RefreshResult("", fact, dim_c, dim_p, rep_c.unionByName(rep_p).unionByName(rep_f))


def refresh_warehouse(spark: SparkSession, wh: Warehouse, batches: Mapping[str, DataFrame],
                      resume: bool = True, batch_id: str | None = None) -> RefreshResult:
    """The whole refresh: land the staged batches, merge them into the raw zone,
    advance the marks, then build ``dim_customers``, ``dim_products`` and
    ``fact_sales`` with their quality checks.

    With ``resume``, runs that were landed but not loaded are finished first, oldest
    first, so an older batch never overwrites a newer one; without it they are left
    behind for good.  Then the given batches are loaded, unless a finished run carries
    the same ``batch_id``: name a batch to be able to repeat its refresh safely."""
    for unfinished in pending_runs(spark, wh):
        if resume:
            log.info("refresh: finishing landed run %s", unfinished)
            load_landed_run(spark, wh, unfinished)
        else:
            leave(spark, wh, unfinished)
    run_id = batch_run(spark, wh, batch_id)
    if run_id is not None and fs.exists(spark, f"{wh.root}/landing/{run_id}/_LOADED"):
        log.info("refresh: batch %s was loaded by run %s", batch_id, run_id)
    else:
        run_id = land_staged_batches(spark, wh, batches, batch_id=batch_id)
        load_landed_run(spark, wh, run_id)
        purge_staging(spark, wh, run_id)
    pending = unbuilt_runs(spark, wh)
    result = build_processed_zone(spark, wh, changed_keys(spark, wh, pending))
    for done in pending:
        fs.touch(spark, f"{wh.root}/landing/{done}/_BUILT")
    result.run_id = run_id
    result.report = save_report(spark, wh, run_id, result.report)
    return result


def save_report(spark: SparkSession, wh: Warehouse, run_id: str, report: DataFrame) -> DataFrame:
    """Keep a run's quality report under ``<root>/quality_reports/run_id=<run_id>/``
    (written once per run), so every run's findings can be read back as one dataset
    partitioned by run; returns the stored report."""
    base = f"{wh.root}/quality_reports/run_id={run_id}"
    path = fs.write_once(spark, f"{base}/_STORED", f"{base}/report", lambda p: report.write.parquet(p))
    return spark.read.schema(RULE_REPORT_SCHEMA).parquet(path)


def quality_history(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Every stored quality report, with the run that produced it."""
    return (spark.read.option("recursiveFileLookup", "false")
            .option("basePath", f"{wh.root}/quality_reports")
            .parquet(f"{wh.root}/quality_reports/run_id=*/report-*"))
