"""Decoding and strict typing of order messages.

A message value is UTF-8 JSON of one object with ``product_id`` and
``quantity`` (JSON integers), ``price_per_unit`` (a JSON number) and
``timestamp`` (a JSON string).  Values are parsed once into Spark's VARIANT
type, which keeps each field's JSON type, so a field of the wrong JSON type
(``"7007"``, ``2.5``, ``"10.99"``) becomes NULL on its own while the other
fields keep their values.  Everything stays a JVM-side column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.timeparse import with_local_time

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

# JSON whitespace before the opening brace of an object.
_OBJECT_START = r"^[ \t\n\r]*\{"
# Follows the value in an array, so that text after the value shows.
_END = "end-of-value"

# Reasons a record cannot become an order, in the order they are checked.
REJECT_REASONS = ("not_json", "bad_field", "bad_timestamp", "unknown_product")


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value) -> Column:
    """Binary value as text; NULL when the bytes are not valid UTF-8."""
    value = _as_col(value)
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def parse_object(value) -> Column:
    """VARIANT of a value that is exactly one complete JSON object, else NULL.

    NULL for a NULL, empty, truncated or non-UTF-8 value, for text that is not
    JSON, and for JSON that is an array or a scalar.
    """
    return _only_value(_value_and_end(value))


def _value_and_end(value) -> Column:
    """The value and an end marker parsed as one array: the parser ignores what follows a complete value."""
    text = decode_utf8(value)
    return F.when(text.rlike(_OBJECT_START), F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))))


def _only_value(parsed: Column) -> Column:
    """The first element, if the end marker is the second and last."""
    complete = ((F.try_variant_get(parsed, "$[1]", "string") == _END)
                & F.variant_get(parsed, "$[2]", "variant").isNull())
    return F.when(complete, F.variant_get(parsed, "$[0]", "variant"))


def _field(obj: Column, name: str) -> tuple[Column, Column]:
    path = f"$.{name}"
    return path, F.schema_of_variant(F.variant_get(obj, path, "variant"))


def json_int(obj: Column, name: str) -> Column:
    """Field as INT when it is a JSON integer within INT range, else NULL."""
    path, kind = _field(obj, name)
    as_long = F.try_variant_get(obj, path, "bigint")
    return F.when((kind == "BIGINT") & as_long.between(INT_MIN, INT_MAX), as_long.cast("int"))


def _is_number(kind: Column) -> Column:
    return (kind == "BIGINT") | (kind == "DOUBLE") | (kind == "FLOAT") | kind.startswith("DECIMAL")


def json_float(obj: Column, name: str) -> Column:
    """Field as a 32-bit FLOAT when it is a JSON number, else NULL."""
    path, kind = _field(obj, name)
    return F.when(_is_number(kind), F.try_variant_get(obj, path, "float"))


# Reading a number as this type rounds it half up to cents.
CENTS = "decimal(28,2)"


def json_cents(obj: Column, name: str) -> Column:
    """Field as an exact decimal rounded half up to cents when it is a JSON number."""
    path, kind = _field(obj, name)
    return F.when(_is_number(kind), F.try_variant_get(obj, path, CENTS))


def json_string(obj: Column, name: str) -> Column:
    """Field text, verbatim, when it is a JSON string, else NULL."""
    path, kind = _field(obj, name)
    return F.when(kind == "STRING", F.variant_get(obj, path, "string"))


def order_fields(value) -> Column:
    """The four typed order fields of a message value, as one struct column.

    Any value that is not one JSON object gives four NULLs.
    """
    obj = parse_object(value)
    return F.struct(
        json_int(obj, "product_id").alias("product_id"),
        json_int(obj, "quantity").alias("quantity"),
        json_float(obj, "price_per_unit").alias("price_per_unit"),
        json_string(obj, "timestamp").alias("timestamp"),
    )


_FIELDS = ("product_id", "quantity", "price_per_unit", "timestamp")


def _typed_fields(messages, value_col, keep, extra: bool):
    """Parse each value once and type its fields, behind a ``Generate`` barrier.

    Projections (which share common subexpressions) parse the value, take each
    field's sub-value once, and read its JSON type and typed value; the
    generator only compares those.  Catalyst does not push a filter on
    generated columns below the generator, so a later filter on the fields (or
    on the record class) reads the typed columns instead of re-inlining the
    JSON parse for every reference.
    """
    obj = "__order_object"
    parsed = messages.select(*keep, _value_and_end(value_col).alias(obj))
    kept = [c for c in parsed.columns if c != obj]
    parsed = parsed.select(*kept, _only_value(F.col(obj)).alias(obj))
    o = F.col(obj)
    subs = parsed.select(*kept, o.isNull().alias("__not_json"),
                         *[F.variant_get(o, f"$.{f}", "variant").alias(f"__v_{f}") for f in _FIELDS])
    v = {f: F.col(f"__v_{f}") for f in _FIELDS}
    typed = subs.select(
        *kept, "__not_json",
        *[F.schema_of_variant(v[f]).alias(f"__k_{f}") for f in _FIELDS],
        F.try_variant_get(v["product_id"], "$", "bigint").alias("__l_product_id"),
        F.try_variant_get(v["quantity"], "$", "bigint").alias("__l_quantity"),
        F.try_variant_get(v["price_per_unit"], "$", "float").alias("__f_price"),
        F.try_variant_get(v["price_per_unit"], "$", CENTS).alias("__c_price"),
        F.variant_get(v["timestamp"], "$", "string").alias("__s_timestamp"),
    )
    k = {f: F.col(f"__k_{f}") for f in _FIELDS}

    def as_int(f):
        n = F.col(f"__l_{f}")
        return F.when((k[f] == "BIGINT") & n.between(INT_MIN, INT_MAX), n.cast("int"))

    number = _is_number(k["price_per_unit"])
    fields = [F.col("__not_json").alias("__not_json")] if extra else []
    fields += [as_int("product_id").alias("product_id"), as_int("quantity").alias("quantity"),
               F.when(number, F.col("__f_price")).alias("price_per_unit")]
    if extra:
        fields.append(F.when(number, F.col("__c_price")).alias("price_cents"))
    fields.append(F.when(k["timestamp"] == "STRING", F.col("__s_timestamp")).alias("timestamp"))
    return typed.select(*kept, F.inline(F.array(F.struct(*fields))))


def with_order_fields(messages, value_col: str = "value", keep=()):
    """Messages parsed into the four order columns, keeping the ``keep`` columns first.

    Each value is parsed a single time per record.
    """
    return _typed_fields(messages, value_col, keep, extra=False)


def classify_messages(messages, value_col: str = "value", keep=()):
    """Typed fields plus the record's class, for validation and health checks.

    Adds ``product_id, quantity, price_per_unit, timestamp`` (typed as the
    order table), ``price_cents`` (the JSON number rounded half up to cents),
    ``event_time`` (strictly parsed local time) and ``status``: one of
    ``not_json``, ``bad_field``, ``bad_timestamp`` or ``parsed``.
    """
    typed = with_local_time(_typed_fields(messages, value_col, keep, extra=True),
                            "timestamp", "event_time", strict=True)
    bad_field = (F.col("product_id").isNull() | F.col("quantity").isNull()
                 | F.col("price_per_unit").isNull() | F.col("timestamp").isNull())
    status = (F.when(F.col("__not_json"), F.lit("not_json"))
              .when(bad_field, F.lit("bad_field"))
              .when(F.col("event_time").isNull(), F.lit("bad_timestamp"))
              .otherwise(F.lit("parsed")))
    return typed.withColumn("status", status).drop("__not_json")


def encode_order(product_id, quantity, price, timestamp) -> Column:
    """UTF-8 JSON bytes of one order object with exactly the four order fields.

    A NULL price is written as JSON ``null``.
    """
    record = F.struct(
        _as_col(product_id).alias("product_id"),
        _as_col(quantity).alias("quantity"),
        _as_col(price).alias("price_per_unit"),
        _as_col(timestamp).alias("timestamp"),
    )
    return F.encode(F.to_json(record, {"ignoreNullFields": "false"}), "UTF-8")


def record_fields_sql(source: str = "order_messages") -> str:
    """DuckDB query over a record table adding the typed order fields and the record class.

    Adds ``product_id, quantity, price_per_unit, price_cents, ts_text,
    event_time`` and ``status`` beside the record columns, as
    :func:`classify_messages` does.  Used by the result SQL.
    """
    from tallyhouse.functions.timeparse import local_time_sql

    def kind(name):
        return f"json_type(obj, '$.{name}')"

    def text(name):
        return f"json_extract_string(obj, '$.{name}')"

    number = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"

    def as_int(name):
        return (f"CASE WHEN {kind(name)} IN ('UBIGINT', 'BIGINT') AND TRY_CAST({text(name)} AS BIGINT) "
                f"BETWEEN -2147483648 AND 2147483647 THEN CAST({text(name)} AS INTEGER) END")
    strict = local_time_sql("ts_text", strict=True)
    return f"""(
  SELECT *, {strict} AS event_time,
    CASE WHEN obj IS NULL THEN 'not_json'
         WHEN product_id IS NULL OR quantity IS NULL OR price_per_unit IS NULL OR ts_text IS NULL THEN 'bad_field'
         WHEN {strict} IS NULL THEN 'bad_timestamp'
         ELSE 'parsed' END AS status
  FROM (
    SELECT *, {as_int('product_id')} AS product_id, {as_int('quantity')} AS quantity,
      CASE WHEN {kind('price_per_unit')} IN {number} THEN CAST({text('price_per_unit')} AS FLOAT) END AS price_per_unit,
      CASE WHEN {kind('price_per_unit')} IN {number}
           THEN CAST({text('price_per_unit')} AS DECIMAL(28,2)) END AS price_cents,
      CASE WHEN {kind('timestamp')} = 'VARCHAR' THEN {text('timestamp')} END AS ts_text
    FROM (
      SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj
      FROM (SELECT *, TRY(decode(value)) AS txt FROM {source})
    )
  )
)"""
