"""Text sources and sinks: line files, delimited lines, JSON lines, text output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def scan_csv(spark: SparkSession, path: str, header: bool = True,
             schema: T.StructType | None = None, **options) -> DataFrame:
    """CSV with a declared schema, or every column as a string when none is given."""
    reader = spark.read.options(header=header, **options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


# Types that a column of texts may have, the narrowest first, with the form of their values; a column that fits none is text.
INFERRED_TYPES = {
    "int": r"^[+-]?[0-9]+\z",
    "long": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
    "timestamp": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?\z",
    "boolean": r"^(?i)(true|false)\z",
}


def infer_types(texts: DataFrame) -> dict[str, str]:
    """The first of ``INFERRED_TYPES`` that fits all values of each text column, else ``string``, in one aggregate.

    Spaces around a value do not matter, and nulls and empty texts fit any type.
    A column without other values is text.
    """
    def fits(column: str, name: str) -> Column:
        value = F.trim(F.col(f"`{column}`"))
        return F.bool_and(F.when(value != "", value.rlike(INFERRED_TYPES[name]) & value.try_cast(name).isNotNull()))

    found = texts.agg(*[F.array(*[fits(c, name) for name in INFERRED_TYPES]) for c in texts.columns]).first()
    return {c: next((name for name, fit in zip(INFERRED_TYPES, row) if fit), "string") for c, row in zip(texts.columns, found)}


def scan_csv_infer(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV files with a header line each, every column in the type that its values show.

    The files are read once to find the types and again when the rows are used.
    An empty field is null. Texts keep their spaces.
    """
    texts = scan_csv(spark, path, **options)
    types = infer_types(texts)
    return texts.select(*[
        F.col(f"`{c}`") if types[c] == "string" else F.trim(F.col(f"`{c}`")).try_cast(types[c]).alias(c) for c in texts.columns])


def compare_types(df: DataFrame, declared: T.StructType) -> DataFrame:
    """``column, declared_type, inferred_type, filled, differs``: a loaded table's types beside the declared ones.

    ``filled`` counts the values that are neither null nor blank text. A declared
    column that the table lacks has no inferred type, and one that was not declared no declared type.
    """
    def names(schema: T.StructType) -> dict[str, str]:
        return {f.name: "long" if isinstance(f.dataType, T.LongType) else f.dataType.simpleString() for f in schema.fields}

    wanted, found = names(declared), names(df.schema)
    filled = {c: F.count_if(F.trim(F.col(f"`{c}`").cast("string")) != "") if c in found else F.lit(0).cast("long")
              for c in [*wanted, *[c for c in found if c not in wanted]]}
    text = lambda value: F.lit(value).cast("string")
    rows = [F.struct(F.lit(c).alias("column"), text(wanted.get(c)).alias("declared_type"), text(found.get(c)).alias("inferred_type"),
                     count.alias("filled"), F.lit(wanted.get(c) != found.get(c)).alias("differs")) for c, count in filled.items()]
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def scan_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines bound by name to a declared record type."""
    return spark.read.schema(schema).json(path)


def split_fields(value: Column, sep: str) -> Column:
    """Split at every occurrence of the literal ``sep``, keeping empty fields."""
    return F.split(value, _quote(sep), -1)


def _quote(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def parse_delimited(lines: DataFrame, sep: str, schema: T.StructType,
                    value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Split, trim and cast each line into the named, typed columns of ``schema``.

    Missing fields and fields that do not cast become null instead of failing.
    """
    fields = split_fields(F.col(value), sep)
    cols = [F.col(c) for c in (keep or [])]
    for i, field in enumerate(schema.fields):
        raw = F.trim(F.get(fields, i))
        cols.append(raw.try_cast(field.dataType).alias(field.name))
    return lines.select(*cols)


def extract_fields(lines: DataFrame, sep: str, positions: dict[str, int],
                   value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Pick fields by position as text; a position past the end of a line is null."""
    fields = split_fields(F.col(value), sep)
    cols = [F.col(c) for c in (keep or [])]
    cols += [F.get(fields, pos).alias(name) for name, pos in positions.items()]
    return lines.select(*cols)


def sink_text(df: DataFrame, path: str, line: Column) -> str:
    """Write one text line per row; fails if ``path`` already exists."""
    df.select(line.alias("value")).write.mode("errorifexists").text(path)
    return path


def pair_line(key: Column, count: Column) -> Column:
    """``(key,count)``: the text form of a counted key."""
    return F.format_string("(%s,%d)", key, count)


def pair_list_line(keys: list[Column], count: Column) -> Column:
    """``([k1, k2],count)``: the text form of a counted composite key."""
    return F.concat(F.lit("(["), F.concat_ws(", ", *keys), F.lit("],"),
                    count.cast("string"), F.lit(")"))
