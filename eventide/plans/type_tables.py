"""One table for each event type, with a typed column for each of its attributes.

Stored events hold their attributes as a free-form list of keys and values. Analysts want columns. The kind of
value that most events use for a key becomes its column's type; values of another kind are kept in a table of
misfits, so that nothing is lost and senders can be told.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import columns as C
from eventide.schemas import VALUE_FIELDS

EVENT_COLUMNS = ["id", "source", "customer", "timestamp"]
COLUMNS = "event_type string, attribute string, kind string, filled bigint, misfits bigint, table string, column string"
#: Events of one type that a task writes into one file.
EVENTS_PER_FILE = 5_000_000


def _attribute_map(attributes: str = "attributes") -> Column:
    """A stored attribute list as a map from key to ``kind``, the first value field set, and the value fields.
    Elements without a key or value are left out, and the last of those with equal keys counts."""
    kind = lambda a: F.coalesce(*[F.when(a[f].isNotNull(), F.lit(f)) for f in VALUE_FIELDS])
    usable = F.filter(attributes, lambda a: a["key"].isNotNull() & kind(a).isNotNull())
    entries = F.transform(
        usable,
        lambda a: F.struct(a["key"].alias("key"), F.struct(kind(a).alias("kind"), *[a[f].alias(f) for f in VALUE_FIELDS]).alias("value")),
    )
    return F.map_from_entries(C.last_value_per_key(entries))


def distinct_names(names: list[str], taken: list[str]) -> dict[str, str]:
    """A column or folder name for each of ``names``: itself where possible. Names that differ from an earlier
    one, or from one in ``taken``, only in case or outer spaces get a number, and so does a blank one."""
    used, found = {t.casefold() for t in taken} | {""}, {}
    for name in sorted(names):
        base, number = name.strip(), 1
        chosen = base
        while chosen.casefold() in used:
            number += 1
            chosen = f"{base}_{number}"
        used.add(chosen.casefold())
        found[name] = chosen
    return found


def _fits(value: Column, kind: str) -> Column:
    """The value if it is of a column's kind; a column of floats takes ints as well."""
    own = F.when(value["kind"] == kind, value[kind])
    return F.coalesce(own, F.when(value["kind"] == "int_value", value["int_value"].cast("double"))) if kind == "float_value" else own


def choose_columns(kinds: dict[tuple[str, str], dict[str, int]]) -> list[tuple[str, str, str, int, int]]:
    """Event type, attribute, kind, filled and misfits, from how many events use each kind for an attribute."""
    chosen = []
    for (event_type, key), counts in sorted(kinds.items()):
        kind = max(VALUE_FIELDS, key=lambda f: counts.get(f, 0))  # the first of several
        filled = counts[kind] + (counts.get("int_value", 0) if kind == "float_value" else 0)
        chosen.append((event_type, key, kind, filled, sum(counts.values()) - filled))
    return chosen


def write_type_tables(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Write the tables of all event types below the new folder ``path`` and return its list of columns.

    ``types/table=N`` holds the events of one type: id, source, customer, timestamp and its attributes.
    ``misfits`` holds the other values, with event id and key. ``columns`` says for every type and attribute
    which table and column has it, its kind, and how many values filled it or didn't fit. Types and keys are
    compared exactly. The number of types and keys is that of tables and columns, so the driver can hold it.
    """
    mapped = events.select("type", *EVENT_COLUMNS, _attribute_map().alias("attributes"))
    sizes = {r["type"]: r["count"] for r in events.groupBy("type").count().collect()}
    counted = mapped.select("type", F.explode("attributes").alias("key", "value")).groupBy("type", "key", "value.kind").count()
    kinds: dict[tuple[str, str], dict[str, int]] = {}
    for r in counted.collect():
        kinds.setdefault((r["type"], r["key"]), {})[r["kind"]] = r["count"]
    chosen = choose_columns(kinds)

    # Events are divided by type once, large types over many tasks; then each table reads just its own.
    numbers = {t: n for n, t in enumerate(sorted(sizes))}
    known = spark.createDataFrame(
        [(t, n, -(-sizes[t] // EVENTS_PER_FILE)) for t, n in numbers.items()], "type string, table int, _files int"
    )
    part = F.pmod(F.xxhash64("id", "timestamp"), F.col("_files"))
    files = sum(-(-n // EVENTS_PER_FILE) for n in sizes.values())
    (
        mapped.join(F.broadcast(known), "type").withColumn("_part", part)
        .repartition(max(files, 1), "table", "_part").drop("_files", "_part")
        .write.partitionBy("table").parquet(f"{path}/by_type")
    )
    staged = spark.read.schema(mapped.schema.add("table", "integer")).parquet(f"{path}/by_type")

    report, expected = [], []
    for event_type, number in numbers.items():
        columns = [c for c in chosen if c[0] == event_type]
        names = distinct_names([c[1] for c in columns], EVENT_COLUMNS)
        value = lambda key: F.try_element_at("attributes", F.lit(key))
        typed = [_fits(value(key), kind).alias(names[key]) for _, key, kind, _, _ in columns]
        staged.where(F.col("table") == number).select(*EVENT_COLUMNS, *typed).write.parquet(f"{path}/types/table={number}")
        report += [(*c, f"types/table={number}", names[c[1]]) for c in columns]
        expected += [(event_type, key, kind) for _, key, kind, _, misfits in columns if misfits]

    values = staged.select("type", "id", F.explode("attributes").alias("key", "value"))
    wanted = F.broadcast(spark.createDataFrame(expected, "type string, key string, expected string"))
    fits = (F.col("value.kind") == F.col("expected")) | (F.col("expected") == "float_value") & (F.col("value.kind") == "int_value")
    misfits = values.join(wanted, ["type", "key"]).where(~fits)
    misfits.select(F.col("type").alias("event_type"), "id", F.col("key").alias("attribute"), "expected", "value.*").write.parquet(f"{path}/misfits")
    spark.createDataFrame(report, COLUMNS).coalesce(1).write.parquet(f"{path}/columns")
    return spark.read.schema(COLUMNS).parquet(f"{path}/columns")
