"""JSON access through Spark's VARIANT type.

Records are parsed once with ``try_parse_json``; keys are then read with
``try_variant_get``.  Python dictionaries tell a missing key from a key holding
JSON null, and so do these helpers: a missing key gives SQL NULL while a JSON
null gives a variant null, recognised by ``is_variant_null``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.functions.numbers import parse_float, python_float_text

# kinds returned by value_kind()
MISSING, NULL, STRING, NUMBER, BOOLEAN, OBJECT, ARRAY = (
    "missing", "null", "string", "number", "boolean", "object", "array",
)

_OBJECT_TEXT = r"^[ \t\n\r]*\{"
# A string, a number, or whatever stands between them.
_TOKEN = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+)'


def parse(text: Column) -> Column:
    """Variant of a JSON text; NULL when it is not valid JSON (bare NaN and repeated keys are invalid)."""
    return F.try_parse_json(text)


def evaluate_once(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, but computed before any later filter.

    Catalyst pushes filters below projections by substituting the projected
    expressions, so a filter on a column derived from a parsed JSON value would
    parse (and derive) it again.  A one-row generator per input row is a
    point filters cannot cross, so every row is parsed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def is_object_text(text: Column, parsed: Column) -> Column:
    """True when ``text`` parsed and is a JSON object (cheap: looks at the first token only)."""
    return parsed.isNotNull() & F.coalesce(text.rlike(_OBJECT_TEXT), F.lit(False))


def field(v: Column, key: str) -> Column:
    """Value of top-level ``key`` as a variant; SQL NULL when the key is missing."""
    return F.try_variant_get(v, f'$["{key}"]', "variant")


_NUMBER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT"]


def value_kind(x: Column, t: Column | None = None) -> Column:
    """JSON kind of a variant value: missing, null, string, number, boolean, object or array.

    ``t`` may pass a precomputed ``schema_of_variant(x)`` (see :func:`with_fields`).
    The kind is the leading word of the type (``OBJECT<...>``, ``DECIMAL(p,s)``).
    """
    t = F.schema_of_variant(x) if t is None else t
    word = F.substring_index(F.substring_index(t, "<", 1), "(", 1)
    return (
        F.when(x.isNull(), F.lit(MISSING))
        .when(F.is_variant_null(x), F.lit(NULL))
        .when(word.isin(*_NUMBER_TYPES), F.lit(NUMBER))
        .otherwise(F.lower(word))
    )


def with_fields(df: DataFrame, v: str, keys: list[str], prefix: str = "_") -> DataFrame:
    """Add, for each key of the object in column ``v``: its value (``<prefix>x_<key>``),
    type (``<prefix>t_<key>``) and kind (``<prefix>k_<key>``).

    Each is computed once per row in its own projection, so expressions that
    use a field several times stay small and compile fast.
    """
    df = df.select("*", *[field(F.col(v), k).alias(f"{prefix}x_{k}") for k in keys])
    df = df.select("*", *[F.schema_of_variant(F.col(f"{prefix}x_{k}")).alias(f"{prefix}t_{k}") for k in keys])
    return df.select("*", *[
        value_kind(F.col(f"{prefix}x_{k}"), F.col(f"{prefix}t_{k}")).alias(f"{prefix}k_{k}") for k in keys
    ])


def fx(key: str, prefix: str = "_") -> Column:
    """Value column of ``key`` added by :func:`with_fields`."""
    return F.col(f"{prefix}x_{key}")


def fk(key: str, prefix: str = "_") -> Column:
    """Kind column of ``key`` added by :func:`with_fields`."""
    return F.col(f"{prefix}k_{key}")


def text_of(key: str, prefix: str = "_") -> Column:
    """Text value of ``key`` (NULL unless it is a string), from :func:`with_fields` columns."""
    return as_text(fx(key, prefix), fk(key, prefix))


def number_of(key: str, allow_bool: bool = False, prefix: str = "_") -> Column:
    """Numeric value of ``key`` as :func:`as_number` reads it, from :func:`with_fields` columns."""
    return as_number(fx(key, prefix), allow_bool, fk(key, prefix))


def as_text(x: Column, kind: Column | None = None) -> Column:
    """The string held by a variant, NULL for any other kind."""
    kind = value_kind(x) if kind is None else kind
    return F.when(kind == STRING, F.try_variant_get(x, "$", "string"))


def as_number(x: Column, allow_bool: bool = False, kind: Column | None = None) -> Column:
    """Double of a JSON number or of numeric text (nan and inf included), else NULL.

    With ``allow_bool`` true and false read as 1.0 and 0.0, as ``float()`` does.
    """
    kind = value_kind(x) if kind is None else kind
    out = F.when(kind == NUMBER, F.try_variant_get(x, "$", "double")).when(
        kind == STRING, parse_float(F.try_variant_get(x, "$", "string"))
    )
    if allow_bool:
        out = out.when(kind == BOOLEAN, F.try_variant_get(x, "$", "boolean").cast("double"))
    return out


def _each_token(text: Column, change: Callable[[Column], Column]) -> Column:
    """JSON text with every token rewritten."""
    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(1)), change), "")


def canonical_text(x: Column) -> Column:
    """Compact JSON text that is equal for equal values: keys sorted, ``1e2``, ``100.0`` and ``100`` all ``100``.

    Numbers with a fraction or an exponent compare as doubles.
    """
    def spell(token: Column) -> Column:
        number = token.try_cast("double")
        whole = number.try_cast("decimal(38,0)")
        text = F.when(whole.cast("double") == number, whole.cast("string")).otherwise(number.cast("string"))
        return F.when(token.rlike(r"^-?[0-9]+[.eE]"), text).otherwise(token)

    return _each_token(F.to_json(x), spell)


def _python_escapes(text: Column) -> Column:
    """Control characters inside a JSON string as Python spells them (``\\x01`` for ``\\u0001``)."""
    spelt = {f"\\u{code:04X}": code for code in range(32)} | {"\\b": 8, "\\f": 12}

    def respell(part: Column) -> Column:
        for json, code in spelt.items():
            part = F.replace(part, F.lit(json), F.lit(repr(chr(code))[1:-1]))
        return part

    # A backslash that stands for itself is never part of another escape.
    return F.array_join(F.transform(F.split(text, r"\\\\"), respell), "\\\\")


def _python_nested(text: Column) -> Column:
    """The JSON text of an array or object as Python's ``str()`` prints the decoded value."""
    def show(token: Column) -> Column:
        text = F.replace(_python_escapes(token.substr(F.lit(2), F.length(token) - 2)), F.lit('\\"'), F.lit('"'))
        quoted = F.when(text.contains("'") & ~text.contains('"'), F.concat(F.lit('"'), text, F.lit('"'))).otherwise(
            F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("\\'")), F.lit("'")))
        between = token
        for json, python in ((",", ", "), (":", ": "), ("true", "True"), ("false", "False"), ("null", "None")):
            between = F.replace(between, F.lit(json), F.lit(python))
        return (
            F.when(token.startswith('"'), quoted)
            .when(token.rlike(r"^-?[0-9]+[.eE]"), python_float_text(token.try_cast("double")))
            .otherwise(between)
        )

    return _each_token(text, show)


def python_text(x: Column, t: Column | None = None, text: Column | None = None) -> Column:
    """The value as Python's ``str()`` prints the decoded JSON value.

    Missing and null print as None, booleans as True/False, integers as digits
    and fractional numbers as Python floats (7.5, 60000.0).  Arrays and objects
    print with Python's quotes and spaces.  ``t`` may pass a precomputed
    ``schema_of_variant(x)`` and ``text`` the value's own JSON text, which keeps
    the order of an object's keys; without it they are sorted.
    """
    t = F.schema_of_variant(x) if t is None else t
    is_int = t.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT)$") | t.rlike(r"^DECIMAL\((19|[2-9][0-9]),0\)$")
    return (
        F.when(x.isNull() | F.is_variant_null(x), F.lit("None"))
        .when(t == "STRING", F.try_variant_get(x, "$", "string"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(x, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
        .when(is_int, F.try_variant_get(x, "$", "string"))
        .when(t.rlike(r"^(DECIMAL|DOUBLE|FLOAT)"), python_float_text(F.try_variant_get(x, "$", "double")))
        .otherwise(_python_nested(F.to_json(x) if text is None else text))
    )


def as_map(v: Column) -> Column:
    """An object variant as ``map<string, variant>``; NULL for other kinds."""
    return v.try_cast("map<string,variant>")
