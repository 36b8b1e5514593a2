"""Column expressions over loosely typed fields stored as JSON text.

Learner flags (``selected``, ``launch_count``) and log ``value`` fields arrive
as the JSON text of whatever the app exported: ``1e3`` (a number), ``"1e3"``
(a string), ``true``, ``null``, ``[1]`` or free text.  Everything here is a
native Spark expression (regular expressions, ``try_cast`` and
``try_parse_json``), so it stays inside whole-stage code generation and never
round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# White space that JSON allows around a value.
JSON_SPACE = " \t\n\r"

# JSON number grammar, and its integer-only subset (no fraction, no exponent).
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
JSON_INTEGER = r"-?(?:0|[1-9][0-9]*)"

# A score spelled as text: ASCII digits with at most one dot and at least one digit.
SCORE_TEXT = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)"

# A decimal number spelled as text: optional sign, fraction and exponent, no spaces.
DECIMAL_TEXT = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# A number without fraction and exponent, however it is spelled.
WHOLE_NUMBER = r"[+-]?[0-9]+"

# Valid numeric scores other than plain non-negative integers must be 0 or lie in
# [SCORE_MIN, SCORE_LIMIT): outside that range the exporting app prints an exponent.
SCORE_MIN = 1e-4
SCORE_LIMIT = 1e16


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_text(c: Column | str) -> Column:
    """The JSON text with the white space JSON permits around a value removed."""
    return F.btrim(_col(c), F.lit(JSON_SPACE))


def _full(pattern: str) -> str:
    # \z rather than $: in Java regular expressions $ also matches before a final newline.
    return rf"^{pattern}\z"


def _string_content(text: Column) -> Column:
    """Decoded content of a JSON string literal, or NULL when the text is not one."""
    return F.try_variant_get(F.try_parse_json(text), "$", "string")


def _string_matching(text: Column, pattern: str) -> Column:
    """Content of a JSON string literal whose decoded text fully matches ``pattern``.

    Literals without escapes are matched directly on the text between the quotes;
    only literals containing a backslash are decoded by the JSON parser.
    """
    quoted = text.rlike(_full(f'"{pattern}"'))
    inner = F.substring(text, F.lit(2), F.length(text) - F.lit(2))
    decoded = _string_content(text)
    return (
        F.when(quoted, inner)
        .when(
            text.startswith('"') & text.contains("\\") & decoded.rlike(_full(pattern)),
            decoded,
        )
    )


def parsed_json(text: Column) -> Column:
    """The VARIANT value of a text that is exactly one JSON value, else NULL.

    Spark's parser stops after the first value and ignores what follows, so the
    text is parsed as the first element of a list whose second element is known: a
    digest of the text, which no text can hold itself.
    Objects that repeat a key are valid JSON; the session is told to accept them.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    end = F.sha2(text, 256)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))
    whole = (F.try_variant_get(listed, "$[1]", "string") == end) & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(listed, "$[0]", "variant"))


def json_kind(c: Column | str, trimmed: bool = False) -> Column:
    """JSON type of a value text.

    ``absent`` for SQL NULL (the field was missing), else ``null``, ``boolean``,
    ``number``, ``string``, ``array``, ``object``, or ``invalid`` when the text
    is not valid JSON.  Pass ``trimmed=True`` for a column that already went
    through :func:`json_text` (project it once when several rules read it).
    """
    raw = _col(c)
    text = raw if trimmed else json_text(raw)
    first = F.substring(text, 1, 1)
    parsed_ok = parsed_json(text).isNotNull()
    return (
        F.when(raw.isNull(), F.lit("absent"))
        .when(text.rlike(_full(JSON_NUMBER)), F.lit("number"))
        .when(text.isin("true", "false"), F.lit("boolean"))
        .when(text == "null", F.lit("null"))
        .when((first == '"') & parsed_ok, F.lit("string"))
        .when((first == "[") & parsed_ok, F.lit("array"))
        .when((first == "{") & parsed_ok, F.lit("object"))
        .otherwise(F.lit("invalid"))
    )


def json_score(c: Column | str, trimmed: bool = False) -> Column:
    """The valid numeric score held by a value text, as a double, else NULL.

    Valid: a JSON number written without fraction or exponent that is at least
    0; any other JSON number equal to 0 or within [1e-4, 1e16); or a JSON string
    whose whole text is ASCII digits with at most one dot.  Booleans, nulls,
    arrays, objects and absent values are never scores.  ``-0.0`` scores 0.
    ``trimmed`` is as for :func:`json_kind`.
    """
    text = _col(c) if trimmed else json_text(c)
    # Cast only number texts: a failing cast costs far more than the pattern test.
    number = F.when(text.rlike(_full(JSON_NUMBER)), text.try_cast("double"))
    in_range = (number == 0) | ((number >= SCORE_MIN) & (number < SCORE_LIMIT))
    number_ok = F.when(text.rlike(_full(JSON_INTEGER)), number >= 0).otherwise(in_range)
    string_score = _string_matching(text, SCORE_TEXT).try_cast("double")
    # Adding 0.0 turns -0.0 into 0.0 and leaves every other value as it is.
    return F.when(number_ok, number).otherwise(string_score) + F.lit(0.0)


def lenient_int(c: Column | str) -> Column:
    """Lenient integer coercion of a flag or counter stored as JSON text.

    A JSON number, or a JSON string holding a decimal number (optional sign,
    fraction and exponent; no spaces), becomes that number truncated toward
    zero; ``true`` is 1; anything else (absent, null, false, NaN, infinite,
    arrays, objects, other text) is 0.
    """
    text = json_text(c)
    number = F.when(text.rlike(_full(JSON_NUMBER)), text).otherwise(_string_matching(text, DECIMAL_TEXT))
    # Integers are cast as they are: a double holds them exactly only up to 2^53.
    # try_cast to bigint truncates toward zero and gives NULL for infinities
    # and values beyond the range of a long.
    truncated = F.when(number.rlike(_full(WHOLE_NUMBER)), number.try_cast("long")).otherwise(
        number.try_cast("double").try_cast("long")
    )
    return (
        F.when(text == "true", F.lit(1).cast("long"))
        .otherwise(F.coalesce(truncated, F.lit(0).cast("long")))
    )


# The same rules in DuckDB SQL, used by the tests to check the Spark
# expressions independently.  ``{v}`` is the value column.
_SQL_TEXT = "trim({v}, ' \t\n\r')"
_SQL_STRING = (
    "CASE WHEN json_valid({t}) AND json_type(CAST({t} AS JSON)) = 'VARCHAR' "
    "THEN json_extract_string({t}, '$') END"
)
SCORE_SQL = (
    "(CASE WHEN regexp_full_match({t}, '" + JSON_NUMBER + "') THEN "
    "CASE WHEN (regexp_full_match({t}, '" + JSON_INTEGER + "') AND CAST({t} AS DOUBLE) >= 0) "
    "OR CAST({t} AS DOUBLE) = 0 OR (CAST({t} AS DOUBLE) >= 1e-4 AND CAST({t} AS DOUBLE) < 1e16) "
    "THEN CAST({t} AS DOUBLE) + 0.0 END "
    "WHEN regexp_full_match(" + _SQL_STRING + ", '" + SCORE_TEXT + "') "
    "THEN CAST(" + _SQL_STRING + " AS DOUBLE) + 0.0 END)"
)
LENIENT_INT_SQL = (
    "(CASE WHEN {t} = 'true' THEN CAST(1 AS BIGINT) ELSE coalesce("
    "TRY_CAST(regexp_extract({t}, '^\"?([+-]?[0-9]+)\"?$', 1) AS BIGINT), TRY_CAST(trunc("
    "CASE WHEN regexp_full_match({t}, '" + JSON_NUMBER + "') THEN TRY_CAST({t} AS DOUBLE) "
    "WHEN regexp_full_match(" + _SQL_STRING + ", '" + DECIMAL_TEXT + "') "
    "THEN TRY_CAST(" + _SQL_STRING + " AS DOUBLE) END) AS BIGINT), CAST(0 AS BIGINT)) END)"
)
KIND_SQL = (
    "(CASE WHEN {v} IS NULL THEN 'absent' "
    "WHEN regexp_full_match({t}, '" + JSON_NUMBER + "') THEN 'number' "
    "WHEN {t} IN ('true', 'false') THEN 'boolean' WHEN {t} = 'null' THEN 'null' "
    "WHEN NOT json_valid({t}) THEN 'invalid' "
    "WHEN left({t}, 1) = '\"' THEN 'string' WHEN left({t}, 1) = '[' THEN 'array' "
    "WHEN left({t}, 1) = '{{' THEN 'object' ELSE 'invalid' END)"
)


def sql_score(v: str) -> str:
    """DuckDB SQL for :func:`json_score` of column ``v``."""
    return SCORE_SQL.format(t=_SQL_TEXT.format(v=v))


def sql_lenient_int(v: str) -> str:
    """DuckDB SQL for :func:`lenient_int` of column ``v``."""
    return LENIENT_INT_SQL.format(t=_SQL_TEXT.format(v=v))


def sql_kind(v: str) -> str:
    """DuckDB SQL for :func:`json_kind` of column ``v``."""
    return KIND_SQL.format(v=v, t=_SQL_TEXT.format(v=v))
