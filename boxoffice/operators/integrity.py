"""Table integrity as jobs: NOT NULL, enum, length and range rules; primary and unique keys;
foreign keys; stored counters against the rows they summarize; and booking arithmetic.

Every check is a single pass or an anti/semi join per rule, unioned into one findings
frame, so the whole report is one plan with one scan per table and rule group.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice.functions.core import as_timestamp
from boxoffice.sources.schemas import (
    DEFAULTS,
    DOMAINS,
    FOREIGN_KEYS,
    LOAD_TIMES,
    MAX_LENGTHS,
    NOT_NULL,
    RANGES,
    SCHEMAS,
    STATE_TABLES,
    UNIQUE_PAIR_KEYS,
    UNIQUE_TEXT_KEYS,
    id_column,
)
from boxoffice.sources.tables import Tables

def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_rules(table: str) -> list[tuple[str, str, Column]]:
    """(column, rule, broken-condition) for every column rule of ``table``."""
    rules: list[tuple[str, str, Column]] = []
    for col in NOT_NULL.get(table, []):
        rules.append((col, "not_null", F.col(col).isNull()))
    for col, values in DOMAINS.get(table, {}).items():
        rules.append((col, "domain", F.col(col).isNotNull() & ~F.col(col).isin(*values)))
    for col, limit in MAX_LENGTHS.get(table, {}).items():
        rules.append((col, "max_length", F.coalesce(F.char_length(col) > limit, F.lit(False))))
    for col, (low, high) in RANGES.get(table, {}).items():
        rules.append((col, "range", F.col(col).isNotNull() & ~F.col(col).between(low, high)))
    return rules


def check_table_columns(df: DataFrame, table: str) -> DataFrame:
    """One finding per (row, column, rule) broken in one table, from a single scan. Rows are
    first filtered on "any rule broken" (a plain predicate inside generated code), so only
    offending rows are expanded into one row per broken rule."""
    rules = column_rules(table)
    broken = reduce(lambda a, b: a | b, [cond for _, _, cond in rules])
    flags = F.array(*[
        F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
        for col, rule, cond in rules])
    return (df.filter(broken)
            .select(F.col(id_column(table)).alias("row_id"), F.explode(flags).alias("f"))
            .filter(F.col("f").isNotNull())
            .select(F.lit(table).alias("table_name"), "row_id", "f.column_name", "f.rule"))


def check_columns(t: Tables, tables: list[str] | None = None) -> DataFrame:
    """Every column value that breaks a NOT NULL, enum, length or rating rule."""
    return _union([check_table_columns(t[name], name) for name in (tables or STATE_TABLES)])


def _key_specs(table: str) -> list[tuple[str, Column]]:
    """(key name, key text) of every primary and unique key of ``table``."""
    specs = [(id_column(table), F.col(id_column(table)).cast("string"))]
    for col in UNIQUE_TEXT_KEYS.get(table, []):
        specs.append((col, F.lower(col)))
    for a, b in UNIQUE_PAIR_KEYS.get(table, []):
        specs.append((f"{a},{b}", F.concat(F.col(a).cast("string"), F.lit(":"),
                                           F.col(b).cast("string"))))
    return specs


def _key_values(df: DataFrame, table: str) -> DataFrame:
    """(key_name, key_value, row_id) for every key of every row, NULL keys left out."""
    specs = _key_specs(table)
    keys = F.array(*[F.struct(F.lit(name).alias("key_name"), value.alias("key_value"))
                     for name, value in specs])
    return (df.select(F.col(id_column(table)).alias("row_id"), F.explode(keys).alias("k"))
            .select("k.key_name", "k.key_value", "row_id")
            .filter(F.col("key_value").isNotNull()))


def _all_key_values(t: Tables, tables: list[str]) -> DataFrame:
    """(table_name, key_name, key_value, row_id) for every key of every row of ``tables``,
    unioned so one grouped pass finds duplicates of all keys at once."""
    return _union([_key_values(t[name], name).select(F.lit(name).alias("table_name"), "*")
                   for name in tables])


def check_unique(t: Tables, tables: list[str] | None = None) -> DataFrame:
    """Values of primary and unique keys held by more than one row (text keys compared
    lower-cased, untrimmed; identical repeated rows count)."""
    values = _all_key_values(t, tables or STATE_TABLES)
    return (values.groupBy("table_name", "key_name", "key_value")
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))


def unique_findings(t: Tables, tables: list[str] | None = None) -> DataFrame:
    """Row-level form of :func:`check_unique`: one finding per row holding a duplicated key
    value (rule 'unique', column_name the key name)."""
    values = _all_key_values(t, tables or STATE_TABLES)
    keys = ["table_name", "key_name", "key_value"]
    dup = (values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
           .filter(F.col("n") > 1).select(*keys))
    return values.join(dup, keys, "left_semi").select(
        "table_name", "row_id", F.col("key_name").alias("column_name"), F.lit("unique").alias("rule"))


def check_foreign_keys(t: Tables, tables: list[str] | None = None) -> DataFrame:
    """Rows whose reference points at no parent row (a NULL reference passes). References to
    one parent table are unioned and checked with a single anti join against its ids, so each
    parent is scanned once however many tables point at it."""
    wanted = set(tables or STATE_TABLES)
    frames = []
    for parent in dict.fromkeys(p for _, _, p in FOREIGN_KEYS):
        refs = [(child, col) for child, col, p in FOREIGN_KEYS
                if p == parent and child in wanted and parent in wanted]
        if not refs:
            continue
        children = _union([
            t[child].filter(F.col(col).isNotNull()).select(
                F.lit(child).alias("table_name"), F.col(id_column(child)).alias("row_id"),
                F.lit(col).alias("column_name"), F.col(col).cast("bigint").alias("value"))
            for child, col in refs])
        parents = t[parent].select(F.col("id").alias("value")).distinct()
        frames.append(children.join(parents, "value", "left_anti")
                      .select("table_name", "row_id", "column_name", "value"))
    return _union(frames)


def integrity_findings(t: Tables, tables: list[str] | None = None) -> DataFrame:
    """All findings at row level: (table_name, row_id, column_name, rule) for rules
    not_null, domain, max_length, range, unique and foreign_key."""
    fks = check_foreign_keys(t, tables).select(
        "table_name", "row_id", "column_name", F.lit("foreign_key").alias("rule"))
    return _union([check_columns(t, tables), unique_findings(t, tables), fks])


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Per (table, rule) with findings: number of findings and of distinct rows involved."""
    return findings.groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("violations"), F.count_distinct("row_id").alias("bad_rows"))


def flag_quarantined(df: DataFrame, table: str, findings: DataFrame) -> DataFrame:
    """Rows of one table with ``quarantined``: true when the row's id is involved in any
    finding. One pass over the table serves both the clean and the quarantined output."""
    key = id_column(table)
    bad = (findings.filter(F.col("table_name") == table)
           .select(F.col("row_id").alias(key)).distinct().withColumn("_bad", F.lit(True)))
    return (df.join(bad, key, "left")
            .withColumn("quarantined", F.coalesce("_bad", F.lit(False))).drop("_bad")
            .select(*df.columns, "quarantined"))


def counter_drift(t: Tables) -> DataFrame:
    """Tiers whose stored sold counter differs from the tickets actually held (status not
    'cancelled'); a tier with no tickets holds 0. Tickets are counted per tier first."""
    held = (t.tickets.filter(F.col("status") != "cancelled")
            .groupBy("ticket_type_id").agg(F.count(F.lit(1)).alias("held")))
    tiers = t.ticket_types.select(F.col("id").alias("ticket_type_id"), "event_id", "sold_quantity",
                                  "total_quantity")
    joined = (tiers.join(held, "ticket_type_id", "left")
              .withColumn("held", F.coalesce("held", F.lit(0).cast("bigint"))))
    return (joined.filter(~F.col("sold_quantity").eqNullSafe(F.col("held")))
            .select("ticket_type_id", "event_id", "sold_quantity", "held",
                    (F.col("sold_quantity") - F.col("held")).alias("drift"),
                    (F.col("held") > F.col("total_quantity")).alias("oversold")))


def booking_consistency(t: Tables) -> DataFrame:
    """Per booking: ordered units against issued tickets, gross and expected net against
    the stored total, and each line's subtotal against price times quantity."""
    lines = t.booking_items.groupBy("booking_id").agg(
        F.sum("quantity").cast("bigint").alias("line_quantity"),
        F.sum("subtotal").cast(T.DecimalType(20, 2)).alias("gross"),
        F.bool_and(F.coalesce(F.col("subtotal") == F.col("unit_price") * F.col("quantity"),
                              F.lit(False))).alias("lines_ok"))
    tickets = t.tickets.groupBy("booking_id").agg(F.count(F.lit(1)).alias("ticket_count"))
    zero = F.lit(0).cast(T.DecimalType(20, 2))
    out = (t.bookings.select(F.col("id").alias("booking_id"), "total_amount", "discount_amount")
           .join(lines, "booking_id", "left").join(tickets, "booking_id", "left")
           .select("booking_id",
                   F.coalesce("line_quantity", F.lit(0).cast("bigint")).alias("line_quantity"),
                   F.coalesce("ticket_count", F.lit(0).cast("bigint")).alias("ticket_count"),
                   F.coalesce("gross", zero).alias("gross"),
                   "total_amount", "discount_amount", F.coalesce("lines_ok", F.lit(True)).alias("lines_ok")))
    expected = F.greatest(F.col("gross") - F.coalesce("discount_amount", zero), zero).cast(
        T.DecimalType(20, 2))
    out = out.withColumn("expected_total", expected)
    consistent = ((F.col("line_quantity") == F.col("ticket_count"))
                  & F.coalesce(F.col("expected_total") == F.col("total_amount"), F.lit(False))
                  & F.col("lines_ok"))
    return out.select("booking_id", "line_quantity", "ticket_count", "gross", "expected_total",
                      consistent.alias("consistent"))


def default_value(table: str, column: str, as_of: str | dt.datetime) -> Column:
    """What the database stores in ``column`` when a row comes without it."""
    value = as_timestamp(as_of) if column in LOAD_TIMES else F.lit(DEFAULTS.get(table, {}).get(column))
    return value.cast(SCHEMAS[table][column].dataType)


def apply_defaults(df: DataFrame, table: str, as_of: str | dt.datetime) -> DataFrame:
    """Complete incoming rows to the full schema of ``table``: present columns are cast and
    kept (an explicit NULL stays NULL); absent columns get their declared default
    (times of creation and change = as_of), else NULL."""
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in df.columns else default_value(table, f.name, as_of)).alias(f.name)
        for f in SCHEMAS[table].fields])
