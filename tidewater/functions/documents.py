"""Repair of the exporter's Python-literal documents into JSON text, and field access.

Document columns hold Python ``repr`` text: single quotes, ``ObjectId('…')`` and
``datetime.datetime(y, m, d, h, mi[, s[, us]])``. Repair unwraps the two calls into
quoted strings and then swaps every single quote for a double quote. Bare ``None``,
``True`` and ``False`` and apostrophes inside values are left as they are, so such a
document is not valid JSON after repair and its fields read as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ObjectId('x') -> 'x' and datetime.datetime(ARGS) -> 'ARGS' (ARGS up to the first ')').
OBJECT_ID_PATTERN = r"ObjectId\('([^']*)'\)"
DATETIME_PATTERN = r"datetime\.datetime\(([^)]*)\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unwrap_object_ids(doc: Column | str) -> Column:
    return F.regexp_replace(_col(doc), OBJECT_ID_PATTERN, "'$1'")


def unwrap_datetimes(doc: Column | str) -> Column:
    return F.regexp_replace(_col(doc), DATETIME_PATTERN, "'$1'")


def double_quotes(doc: Column | str) -> Column:
    return F.replace(_col(doc), F.lit("'"), F.lit('"'))


def repair_document(doc: Column | str, object_ids: bool = True,
                    datetimes: bool = True) -> Column:
    """Repaired JSON text of a document column; NULL stays NULL."""
    c = _col(doc)
    if object_ids:
        c = unwrap_object_ids(c)
    if datetimes:
        c = unwrap_datetimes(c)
    return double_quotes(c)


def json_text_fields(json_text: Column | str, *fields: str) -> Column:
    """Struct of the named top-level fields, each as text.

    Numbers keep their printed form ("7", "29.9") so callers cast them. A field that holds
    an object or array is NULL, and so are all when the text is not one valid JSON object.
    """
    text = _col(json_text)
    kind = "array<struct<" + ", ".join(f"`{f}`: string" for f in fields) + ">>"

    def scalar(document: Column, field: str) -> Column:
        value = document[field]
        # Text may begin with a bracket, too; only then is the value's type looked up.
        plain = value.isNull() | ~value.rlike(r"^[\[{]")
        return F.when(plain | ~_is_nested(text, field), value).alias(field)

    # Bound to a variable, the parsed document is not repeated for each of its uses.
    parsed = F.array(F.from_json(F.concat(F.lit("["), text, F.lit("]")), kind))
    one = F.transform(parsed, lambda found: F.struct(*[scalar(F.when(F.size(found) == 1, F.get(found, F.lit(0))), f) for f in fields]))
    return F.get(one, F.lit(0))


def _is_nested(json_text: Column, field: str) -> Column:
    """Whether a field of a document holds an object or an array."""
    document, path = F.try_parse_json(json_text), f"$.{field}"
    return (F.try_variant_get(document, path, "array<variant>").isNotNull()
            | F.try_variant_get(document, path, "map<string, variant>").isNotNull())


def _only_document(json_text: Column | str, kind: str) -> Column:
    """The document as ``kind``, or NULL if anything follows it.

    Spark's parser stops at a document's end. Within brackets, further text is an error or
    a second element.
    """
    found = F.from_json(F.concat(F.lit("["), _col(json_text), F.lit("]")), f"array<{kind}>")
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))


def json_list(json_text: Column | str, element: str = "string") -> Column:
    """Elements of a document that is one list, or NULL for anything else."""
    return _only_document(json_text, f"array<{element}>")


def is_valid_json(json_text: Column | str) -> Column:
    """True when the text parses as JSON, False when not, NULL for NULL."""
    c = _col(json_text)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.size(F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>")) == 1, F.lit(False)))
