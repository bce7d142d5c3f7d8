"""Parsing and writing of order events in the feed's JSON wire format.

An event is one JSON object per line with eight optional fields. A field that
is missing, JSON null or of the wrong JSON type parses to NULL without
affecting the other fields; a line that is not a JSON object gives NULL for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wire names of the eight order fields, their column names and SQL types.
ORDER_FIELDS = [
    ("timestamp", "order_ts", "timestamp"),
    ("Days for shipment (scheduled)", "days_scheduled", "int"),
    ("Category Id", "category_id", "int"),
    ("Order Item Quantity", "quantity", "int"),
    ("Shipping Mode", "shipping_mode", "string"),
    ("distance", "distance", "double"),
    ("Market", "market", "string"),
    ("Sales", "sales", "double"),
]

# ISO-8601 date-time: date, 'T', time with optional seconds and fraction,
# then an optional zone designator (Z or an offset in hours, or hours and minutes).
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def _wire_schema(all_variant: bool) -> str:
    # Number fields are parsed to their type directly (a fraction in an int
    # field or text in a number field becomes NULL); text fields are kept as
    # VARIANT so that a number sent in a text field can be told apart.
    parts = []
    for wire, _, sql_type in ORDER_FIELDS:
        kind = "variant" if all_variant or sql_type in ("string", "timestamp") else sql_type
        parts.append(f"`{wire}`: {kind}")
    return "struct<" + ", ".join(parts) + ">"


WIRE_SCHEMA = _wire_schema(all_variant=False)
RAW_SCHEMA = _wire_schema(all_variant=True)
# "NaN" or "Infinity" sent as text in a number field is text, hence NULL.
JSON_OPTIONS = {"allowNonNumericNumbers": "false"}
STRICT_OPTIONS = {**JSON_OPTIONS, "allowSingleQuotes": "false"}


def is_json_object(value) -> Column:
    """True when the whole text is one JSON object, else false (NULL text included).

    A parser stops at the end of the first value, so the text is read as the only
    value inside another object: anything before or after it is then an error.
    """
    v = F.col(value) if isinstance(value, str) else value
    around = F.from_json(F.concat(F.lit('[{"line":'), v, F.lit("}]")), "array<map<string,string>>", STRICT_OPTIONS)
    alone = (F.size(around) == 1) & (F.size(F.get(around, 0)) == 1)
    return F.coalesce(v.rlike(r"^\s*\{") & alone, F.lit(False))


def variant_text(v: Column) -> Column:
    """The text of a JSON string value; NULL for any other JSON type."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def parse_event_time(text) -> Column:
    """ISO-8601 text to a timestamp: no zone means UTC, a zone is converted;
    anything else is NULL (never an error)."""
    t = F.col(text) if isinstance(text, str) else text
    zoned = t.rlike(r"T.*(Z|[+-]\d{2}(:?\d{2})?)$")
    whole = F.regexp_replace(t, r"(T\d{2}:\d{2})(?=Z|[+-]|$)", "$1:00")
    explicit = F.when(zoned, whole).otherwise(F.concat(whole, F.lit("Z")))
    return F.when(t.rlike(ISO_DATETIME_PATTERN), explicit.try_cast("timestamp"))


def _typed_field(wire_struct: Column, wire: str, sql_type: str) -> Column:
    f = wire_struct.getField(wire)
    if sql_type == "timestamp":
        return parse_event_time(variant_text(f))
    if sql_type == "string":
        return variant_text(f)
    return f


def parse_orders(value) -> Column:
    """Struct of ``is_json`` and the eight typed order fields of a line (for
    single use; ``with_order_fields`` parses whole tables)."""
    v = F.col(value) if isinstance(value, str) else value
    raw = F.from_json(v, WIRE_SCHEMA, JSON_OPTIONS)
    ok = is_json_object(v)
    fields = [ok.alias("is_json")]
    for wire, name, sql_type in ORDER_FIELDS:
        fields.append(F.when(ok, _typed_field(raw, wire, sql_type)).alias(name))
    return F.struct(*fields)


def with_order_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``is_json`` and the eight typed order fields to every row.

    The line is parsed once into a struct column; typed fields are read from
    it in later projections, so no parse or text extraction is repeated.
    """
    staged = df.select("*", F.from_json(F.col(value), WIRE_SCHEMA, JSON_OPTIONS).alias("_wire"),
                       is_json_object(value).alias("is_json"))
    texts = [F.col(f"`{c}`") for c in df.columns] + [F.col("is_json")]
    for wire, name, sql_type in ORDER_FIELDS:
        f = F.col("_wire").getField(wire)
        texts.append((variant_text(f) if sql_type in ("string", "timestamp") else f).alias(f"_t_{name}"))
    texted = staged.select(*texts)
    out = [F.col(f"`{c}`") for c in df.columns] + [F.col("is_json")]
    for _, name, sql_type in ORDER_FIELDS:
        t = F.col(f"_t_{name}")
        out.append(F.when(F.col("is_json"), parse_event_time(t) if sql_type == "timestamp" else t)
                   .alias(name))
    return texted.select(*out)


def with_malformed_count(parsed: DataFrame, value: str = "value") -> DataFrame:
    """Add ``n_malformed``: fields that are present, not JSON null, and still
    parsed to NULL (needs the columns of ``with_order_fields``)."""
    staged = parsed.withColumn("_raw", F.from_json(F.col(value), RAW_SCHEMA))
    total = F.lit(0)
    for wire, name, _ in ORDER_FIELDS:
        sent = F.col("_raw").getField(wire)
        present = sent.isNotNull() & ~F.is_variant_null(sent)
        total = total + F.when(present & F.col(name).isNull(), 1).otherwise(0)
    return staged.withColumn("n_malformed", total).drop("_raw")


def malformed_fields(value) -> Column:
    """Number of fields that are present, not JSON null, and still parse to NULL."""
    v = F.col(value) if isinstance(value, str) else value
    raw = F.from_json(v, RAW_SCHEMA)
    parsed = parse_orders(v)
    total = F.lit(0)
    for wire, name, _ in ORDER_FIELDS:
        sent = raw.getField(wire)
        present = sent.isNotNull() & ~F.is_variant_null(sent)
        total = total + F.when(present & parsed.getField(name).isNull(), 1).otherwise(0)
    return total


def to_json_line(order_ts, days_scheduled, category_id, quantity, shipping_mode,
                 distance, market, sales) -> Column:
    """One JSON object with the wire field names and only the non-NULL fields;
    the timestamp is written as zone-less ISO-8601 UTC text."""
    cols = [order_ts, days_scheduled, category_id, quantity, shipping_mode, distance, market, sales]
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    ts_text = F.date_format(cols[0], "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    values = [ts_text] + cols[1:]
    named = [val.alias(wire) for (wire, _, _), val in zip(ORDER_FIELDS, values)]
    # to_json drops NULL struct fields by default (ignoreNullFields).
    return F.to_json(F.struct(*named))
