"""Loading cleaned rows into warehouse tables under key and column rules.

A warehouse table is plain Parquet, so the rules a database would enforce
are checked here, table-wide, before one append:

* ``constraint_violations`` lists every broken column rule (not null, type,
  length, range, allowed values) in one scan;
* ``foreign_key_violations`` lists rows whose key has no parent (anti join);
* ``insert_ignore`` skips rows that collide on a unique key with a stored
  row or an earlier accepted one, exactly as inserting row by row would;
* ``load_table`` applies all of it all-or-nothing and appends once;
* ``load_valid_rows`` judges each row alone and quarantines the bad ones;
* ``assign_ids`` hands out gapless increasing ids without a global sort;
* ``cascade_delete`` removes rows with everything that depends on them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions import parse_iso_date
from souk.functions.times import ISO_DATE_PATTERN
from souk.schema import SPECS, TableSpec
from souk.session import checkpoint_root, stored
from souk.sources.tables import POSITION


# ------------------------------------------------------------------ conform

def convert(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """A value in its target type; NULL when it does not convert."""
    if isinstance(target, T.DateType) and isinstance(source, T.StringType):
        return parse_iso_date(value)
    if source == target:
        return value
    return value.try_cast(target)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The table's columns in order and type.  A default fills a column only
    when it is absent from ``df``; an explicit NULL stays NULL."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for c in spec.columns:
        if c.name in present:
            cols.append(convert(F.col(c.name), present[c.name], c.type).alias(c.name))
        elif c.default is not None:
            cols.append(F.expr(c.default).cast(c.type).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.type).alias(c.name))
    return df.select(*cols)


# -------------------------------------------------------------- violations

def _sql_convert(name: str, source: T.DataType, target: T.DataType) -> str:
    """``convert`` as Spark SQL text."""
    col = f"`{name}`"
    if isinstance(target, T.DateType) and isinstance(source, T.StringType):
        return f"CASE WHEN {col} RLIKE r'{ISO_DATE_PATTERN}' THEN try_cast({col} AS DATE) END"
    if source == target:
        return col
    return f"try_cast({col} AS {target.simpleString()})"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _broken_rules(df: DataFrame, spec: TableSpec) -> Column:
    """An array of (column_name, rule) structs, one per broken rule of a row.

    All rules of a table form one SQL expression, evaluated in one pass.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    checks = []

    def broken(cond: str, column: str, rule: str) -> None:
        checks.append(f"CASE WHEN {cond} THEN named_struct('column_name', '{column}', 'rule', '{rule}') END")

    for c in spec.columns:
        if c.name not in present:
            continue
        value = f"`{c.name}`"
        converted = _sql_convert(c.name, present[c.name], c.type)
        if not c.nullable:
            broken(f"{value} IS NULL", c.name, "not_null")
        if converted != value:
            broken(f"{value} IS NOT NULL AND ({converted}) IS NULL", c.name, "type")
        if c.max_length is not None:
            broken(f"char_length({converted}) > {c.max_length}", c.name, "max_length")
        if c.minimum is not None:
            broken(f"({converted}) < {c.minimum}", c.name, "range")
        if c.maximum is not None:
            broken(f"({converted}) > {c.maximum}", c.name, "range")
        if c.allowed is not None:
            broken(f"({converted}) NOT IN ({', '.join(_sql_text(a) for a in c.allowed)})", c.name, "allowed")
    return F.expr(f"filter(array({', '.join(checks)}), rule -> rule IS NOT NULL)")


def constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per input row and broken column rule: (table_name, id,
    column_name, rule).  A rule on a NULL value passes; keys are not checked
    here."""
    return (
        df.select(F.col("id"), F.explode(_broken_rules(df, spec)).alias("v"))
        .select(F.lit(spec.name).alias("table_name"), "id", "v.column_name", "v.rule")
    )


def with_violation_flag(df: DataFrame, spec: TableSpec, name: str = "violates") -> DataFrame:
    """``df`` plus a boolean column telling whether the row breaks any rule."""
    return df.withColumn(name, F.size(_broken_rules(df, spec)) > 0)


def parent_keys(parent: DataFrame, column: str = "id") -> DataFrame:
    return parent.select(F.col(column).alias("__parent_key")).filter(F.col("__parent_key").isNotNull()).distinct()


def missing_parents(child: DataFrame, column: str, parent: DataFrame, parent_column: str = "id") -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no parent key."""
    keys = parent_keys(parent, parent_column)
    return child.filter(F.col(column).isNotNull()).join(
        keys, child[column] == keys["__parent_key"], "left_anti"
    )


def foreign_key_violations(child: DataFrame, table_name: str, column: str, parent: DataFrame,
                           parent_column: str = "id") -> DataFrame:
    """(table_name, id, column_name, key_value) for each child row whose
    non-NULL key has no parent; a NULL key is not a violation."""
    return missing_parents(child, column, parent, parent_column).select(
        F.lit(table_name).alias("table_name"), F.col("id"), F.lit(column).alias("column_name"),
        F.col(column).cast("long").alias("key_value"),
    )


def _keys_without_parent(child: DataFrame, column: str, parent: DataFrame, parent_column: str = "id") -> DataFrame:
    """The distinct non-NULL values ``__missing`` of a key that no parent has.

    Keys are grouped together with the parents' before they move, so a parent of
    very many rows never gathers them in one task.  The few missing keys are stored,
    so that the planner knows their size and sends them to the rows."""
    keys = child.select(F.col(column).alias("__missing"), F.lit(False).alias("__parent"))
    both = keys.union(parent.select(F.col(parent_column), F.lit(True))).filter(F.col("__missing").isNotNull())
    known = both.groupBy("__missing").agg(F.bool_or("__parent").alias("__known"))
    return stored(known.filter(~F.col("__known")).select("__missing"), "missing-keys")


def foreign_key_violations_of(child: DataFrame, table_name: str,
                              keys: list[tuple[str, DataFrame]]) -> DataFrame:
    """``foreign_key_violations`` for several (column, parent) keys of one child
    table, which should be stored.  A row breaking two keys gives two rows."""
    found = []
    for column, parent in keys:
        missing = _keys_without_parent(child, column, parent)
        found.append(child.join(missing, F.col(column) == F.col("__missing"), "left_semi").select(
            F.lit(table_name).alias("table_name"), "id", F.lit(column).alias("column_name"), F.col(column).cast("long").alias("key_value")))
    return reduce(DataFrame.unionByName, found)


# ------------------------------------------------------------ insert ignore

def _drop_colliding(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is NULL or equals no ``key`` of ``other``."""
    keys = other.select(F.col(key).alias("__key")).filter(F.col("__key").isNotNull()).distinct()
    return rows.join(keys, rows[key] == keys["__key"], "left_anti")


def _first_on_every_key(rows: DataFrame, keys: tuple[str, ...], order: str) -> DataFrame:
    """Rows that come first (by ``order``) among the rows sharing each of
    their non-NULL keys.  Group minima come from partial aggregates, so a key
    shared by very many rows never gathers them in one task.  Only repeated keys
    are stored and meet the rows, which stay where they are while those are few."""
    out = rows
    for k in keys:
        repeated = stored(
            rows.filter(F.col(k).isNotNull())
            .groupBy(F.col(k).alias("__k")).agg(F.min(order).alias("__first"), F.count(F.lit(1)).alias("__n"))
            .filter("__n > 1").select("__k", "__first"),
            "repeated-keys",
        )
        out = out.join(repeated, (out[k] == repeated["__k"]) & (out[order] > repeated["__first"]), "left_anti")
    return out


def insert_ignore(target: DataFrame | None, incoming: DataFrame, keys: tuple[str, ...] = ("id",),
                  order: str = POSITION) -> DataFrame:
    """The rows of ``incoming`` that inserting them one by one in ``order``
    with ``ON CONFLICT DO NOTHING`` would accept.

    A row is accepted when none of its non-NULL keys equals a stored row's or
    an earlier accepted row's; a skipped row blocks nobody.  With one key the
    first row of each key wins.  With several keys the answer is reached in
    rounds: a row that is first on every key among the undecided rows is
    certainly accepted, and rows sharing a key with it are certainly
    skipped.  Each round decides at least the earliest undecided row; almost
    all rows are decided in the first, and later rounds only see rows caught
    in chains of shared keys.  The candidates and each round's undecided
    rows are checkpointed to the session's shared checkpoint folder (one
    job each), which cuts the lineage so every round starts from stored rows.
    """
    cand = incoming
    if target is not None:
        for k in keys:
            cand = _drop_colliding(cand, target, k)
    if len(keys) == 1:
        return _first_on_every_key(cand, keys, order)

    checkpoint_root(incoming.sparkSession)
    cand = cand.checkpoint()
    accepted: list[DataFrame] = []
    while True:
        winners = _first_on_every_key(cand, keys, order)
        accepted.append(winners)
        rest = cand.join(winners.select(F.col(order).alias("__o")), F.col(order) == F.col("__o"), "left_anti")
        for k in keys:
            rest = _drop_colliding(rest, winners, k)
        rest = rest.checkpoint()
        if rest.isEmpty():
            break
        cand = rest
    out = accepted[0]
    for a in accepted[1:]:
        out = out.unionByName(a)
    return out


# --------------------------------------------------------------- load table

@dataclass
class LoadResult:
    table_name: str
    status: str
    rows_attempted: int = 0
    rows_inserted: int = 0
    rows_skipped: int = 0
    rows_violating: int = 0
    reason: str | None = None


def table_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([T.StructField(c.name, c.type) for c in spec.columns])


def ensure_table(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Create an empty warehouse table at ``path`` unless one is there (an
    append of no rows leaves existing rows alone)."""
    spark.createDataFrame([], table_schema(spec)).write.mode("append").parquet(path)


def read_target(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A stored warehouse table (see ``ensure_table``), with the rows that streams
    keep in folders of their own below it."""
    return spark.read.schema(table_schema(spec)).option("recursiveFileLookup", "true").parquet(path)


def load_table(incoming: DataFrame, spec: TableSpec, target_path: str, parents: dict[str, DataFrame],
               order: str = POSITION) -> LoadResult:
    """Validate ``incoming`` against ``spec`` and append the rows an
    insert-ignore accepts to the table at ``target_path``, all or nothing.

    Any broken column rule rejects the batch; so does an accepted row whose
    non-NULL foreign key has no row in ``parents``.  Nothing of a rejected
    batch is written.
    """
    flagged = with_violation_flag(incoming, spec)
    counts = flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if("violates").alias("bad")).first()
    attempted, violating = int(counts["n"]), int(counts["bad"])
    if violating:
        return LoadResult(spec.name, "rejected", attempted, 0, 0, violating, "column rules broken")
    # Stored once, so that they are checked, counted and appended without being found again.
    accepted = stored(_accepted(incoming, spec, target_path, order), f"accepted-{spec.name}")
    for fk in spec.foreign_keys:
        parent = parents.get(fk.parent)
        if parent is not None and not missing_parents(accepted, fk.column, parent, fk.parent_column).isEmpty():
            return LoadResult(spec.name, "rejected", attempted, 0, 0, 0, f"{fk.column} has no parent")
    inserted = accepted.count()
    accepted.write.mode("append").parquet(target_path)
    return LoadResult(spec.name, "loaded", attempted, inserted, attempted - inserted, 0)


def _accepted(incoming: DataFrame, spec: TableSpec, target_path: str, order: str) -> DataFrame:
    """The rows that an insert-ignore into the table accepts, in its columns."""
    keys = tuple(k[0] for k in spec.unique_keys if len(k) == 1)
    target = read_target(incoming.sparkSession, target_path, spec)
    return conform(insert_ignore(target, incoming, keys, order), spec)


def judge_rows(incoming: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """``incoming`` plus ``__broken``: an array of (column_name, rule), one for each
    column rule that a row breaks and each foreign key without a parent row.

    The rows are stored with the column rules that they break, so that later steps
    neither find the rows nor check the rules again."""
    judged, missing = stored(incoming.withColumn("__broken", _broken_rules(incoming, spec)), f"incoming-{spec.name}"), []
    rows = judged
    for i, fk in enumerate(spec.foreign_keys):
        keys = _keys_without_parent(rows, fk.column, parents[fk.parent], fk.parent_column).withColumnRenamed("__missing", f"__missing_{i}")
        judged = judged.join(keys, F.col(fk.column) == F.col(f"__missing_{i}"), "left")
        lost = F.col(f"__missing_{i}").isNotNull()
        missing.append(F.when(lost, F.struct(F.lit(fk.column).alias("column_name"), F.lit("foreign_key").alias("rule"))))
    if missing:
        judged = judged.withColumn("__broken", F.concat("__broken", F.array_compact(F.array(*missing))))
    return judged.select(*incoming.columns, "__broken")


def _counted(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """``rows``, and their number once they were written."""
    written = Observation()
    return rows.observe(written, F.count(F.lit(1)).alias("rows")), written


def _append(rows: DataFrame, path: str) -> int:
    """Append ``rows`` to a table and return how many there were."""
    rows, written = _counted(rows)
    rows.write.mode("append").parquet(path)
    return written.get["rows"]


def load_valid_rows(incoming: DataFrame, spec: TableSpec, target_path: str, parents: dict[str, DataFrame],
                    quarantine_path: str, load_id: str, order: str = POSITION) -> LoadResult:
    """Insert the valid rows of ``incoming`` into the table at ``target_path``.

    A row that breaks a column rule, or whose foreign key no row of ``parents``
    has, goes to the quarantine table instead, with its table, the reason and its
    values as JSON; it keeps no other row out.  Valid rows that collide with a stored or
    earlier row on a unique key are skipped, so a rerun inserts nothing.
    Rows are counted as they are written.
    """
    rows, attempted = _counted(incoming)
    judged = judge_rows(rows, spec, parents)
    bad = F.size("__broken") > 0
    values = [c for c in incoming.columns if c != order]
    reasons = F.array_join(F.transform("__broken", lambda b: F.concat_ws(": ", b["column_name"], b["rule"])), ", ")
    violating = _append(judged.filter(bad).select(
        F.lit(load_id).alias("load_id"), F.lit(spec.name).alias("table_name"), "id", reasons.alias("reason"),
        F.to_json(F.struct(*values), {"ignoreNullFields": "false"}).alias("row"),
    ), quarantine_path)
    inserted = _append(_accepted(judged.filter(~bad).drop("__broken"), spec, target_path, order), target_path)
    total = attempted.get["rows"]
    return LoadResult(spec.name, "loaded", total, inserted, total - violating - inserted, violating)


def load_results_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """The per-table outcome of a load as a small DataFrame."""
    schema = ("table_name string, status string, rows_attempted bigint, rows_inserted bigint, "
              "rows_skipped bigint, rows_violating bigint")
    return spark.createDataFrame(
        [(r.table_name, r.status, r.rows_attempted, r.rows_inserted, r.rows_skipped, r.rows_violating)
         for r in results],
        schema,
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table, as one union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ new ids

def assign_ids(df: DataFrame, group: str, sequence: str, start_after: Column | int = 0,
               id_column: str = "id", block_size: int = 1 << 20) -> DataFrame:
    """Number the rows 1, 2, ... in (``group``, ``sequence``) order, shifted
    by ``start_after``: ids are distinct, gapless and increasing in that order.

    There is no global sort: rows are cut into blocks of at most
    ``block_size`` consecutive sequence numbers within a group, each block
    is numbered by a window partitioned by the block, and each block is
    offset by the rows of all earlier blocks (a running sum over the block
    counts, one row per block).  (``group``, ``sequence``) must be unique.
    """
    start = F.lit(start_after) if not isinstance(start_after, Column) else start_after
    blocked = df.withColumn("__block", F.floor(F.col(sequence) / block_size))
    sizes = blocked.groupBy(group, "__block").agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(
        Window.orderBy(group, "__block").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(group, "__block", F.coalesce(before, F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy(group, "__block").orderBy(sequence))
    return (
        blocked.withColumn("__rank", within)
        .join(offsets, [group, "__block"])
        .withColumn(id_column, (start + F.col("__before") + F.col("__rank")).cast("long"))
        .drop("__block", "__rank", "__before")
    )


# ----------------------------------------------------------- cascade delete

class DeleteRefused(RuntimeError):
    """A delete that would orphan rows of a table without cascading keys."""


def _rows_with(df: DataFrame, column: str, keys: list[int] | DataFrame, keep: bool) -> DataFrame:
    """The rows whose ``column`` is among ``keys``, or with ``keep`` all others."""
    if isinstance(keys, DataFrame):
        return df.join(keys, df[column] == keys["__k"], "left_anti" if keep else "left_semi")
    found = F.coalesce(F.col(column).isin(*keys), F.lit(False))
    return df.filter(~found if keep else found)


def cascade_delete(tables: dict[str, DataFrame], name: str, ids: list[int]) -> dict[str, DataFrame]:
    """``tables`` without the rows of table ``name`` that have the given ids,
    and without all rows that depend on them by the foreign keys of ``SPECS``.

    A key that does not cascade (the daily summary's vendor) refuses the
    delete while a row still refers to a deleted one.  NULL keys refer to
    nothing.
    """
    gone: dict[str, list[int] | DataFrame] = {name: ids}
    left = dict(tables)
    for child, rules in SPECS.items():  # parents come before their children
        if child not in tables:
            continue
        keys = [("id", ids)] if child == name else []
        for key in rules.foreign_keys:
            if child == name or key.parent not in gone:
                continue
            if key.cascades:
                keys.append((key.column, gone[key.parent]))
            elif not _rows_with(tables[child], key.column, gone[key.parent], keep=False).isEmpty():
                raise DeleteRefused(f"{child} still references rows of {key.parent} to delete")
        for column, of in keys:
            left[child] = _rows_with(left[child], column, of, keep=True)
        if keys and child != name:
            lost = [_rows_with(tables[child], column, of, keep=False).select(F.col("id").alias("__k")) for column, of in keys]
            gone[child] = reduce(DataFrame.union, lost).distinct()
    return left


def delete_with_dependents(tables: dict[str, DataFrame], ids: dict[str, list[int]]) -> dict[str, DataFrame]:
    """``cascade_delete`` of rows of several tables.  An id that no row of its
    table has deletes nothing, whatever refers to it."""
    left = tables
    for name, wanted in ids.items():
        found = tables[name].filter(F.col("id").isin(*wanted)).select("id").distinct().collect()
        if found:
            left = cascade_delete(left, name, [r["id"] for r in found])
    return left


def cascade_delete_vendors(tables: dict[str, DataFrame], vendor_ids: list[int],
                           summary: DataFrame | None = None) -> dict[str, DataFrame]:
    """``cascade_delete`` of vendors, refused while the daily summary still has
    a row for one of them."""
    checked = tables if summary is None else {**tables, "daily_sales_summary": summary.withColumn("id", F.lit(None).cast("long"))}
    left = cascade_delete(checked, "vendors", vendor_ids)
    return {t: left[t] for t in tables}


def spec(name: str) -> TableSpec:
    return SPECS[name]
