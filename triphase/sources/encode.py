"""Encoders: rows to JSON lines and to CSV text.

JSON lines keep the table's field order, write every key (NULL as
``null``), write times as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00`` and keep a
nested struct as a nested object. Spark's defaults would drop NULL fields
and cut times to milliseconds, so both are set explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS}


def _double_fields(schema: T.StructType, prefix: str = "") -> list[str]:
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(f.name)
        elif isinstance(f.dataType, T.StructType):
            out += _double_fields(f.dataType)
    return out


def json_line(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object per row holding ``columns`` (default all), in order.

    Non-finite doubles come out quoted ("NaN"); ``encode_json`` writes them
    as bare tokens.
    """
    columns = columns or df.columns
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), JSON_OPTIONS)


def bare_non_finite(line, double_fields: list[str]) -> Column:
    """Unquote "NaN", "Infinity" and "-Infinity" held by the given double fields.

    Spark's JSON reader reads the bare tokens back as the same values. They
    are rare, so only lines holding one pay for the regular expression.
    """
    line = F.col(line) if isinstance(line, str) else line
    if not double_fields:
        return line
    names = "|".join(sorted(set(double_fields), key=len, reverse=True))
    fixed = F.regexp_replace(line, f'([{{,])"({names})":"(NaN|Infinity|-Infinity)"', '$1"$2":$3')
    return F.when(line.contains('":"NaN"') | line.contains('Infinity"'), fixed).otherwise(line)


def encode_json(df: DataFrame, keep: list[str], columns: list[str] | None = None) -> DataFrame:
    """``keep`` columns next to ``line``, the row (or ``columns``) as one JSON object.

    The object is built in one projection and touched up in the next, so the
    touch-up refers to the built text instead of building it again.
    """
    columns = columns or df.columns
    doubles = _double_fields(T.StructType([df.schema[c] for c in columns]))
    built = df.select(*keep, json_line(df, columns).alias("line"))
    return built.select(*keep, bare_non_finite("line", doubles).alias("line"))


def python_float_text(c) -> Column:
    """A double as Python's ``repr`` writes it: shortest digits, at least one decimal.

    1.0, 4202.9 and 0.00015 stay positional; Python switches to exponent form
    below 1e-4 and from 1e16 (1e-05, 1e+16), Spark already from 1e-3 and 1e7.
    """
    x = F.col(c) if isinstance(c, str) else c
    java = x.cast("string")
    sign = F.when(java.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mant = F.regexp_replace(F.regexp_extract(java, r"^-?([0-9.]+)E", 1), r"\.0$", "")
    expo = F.regexp_extract(java, r"E(-?[0-9]+)$", 1).try_cast("int")
    sci = F.format_string("%s%se%s%02d", sign, mant, F.when(expo < 0, F.lit("-")).otherwise(F.lit("+")), F.abs(expo))
    digits = F.replace(mant, F.lit("."), F.lit(""))
    whole = F.rpad(F.substring(digits, F.lit(1), expo + 1), expo + 1, F.lit("0"))
    rest = F.substring(digits, expo + 2, F.length(digits))
    plain = F.when(expo < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -expo - 1), digits)).otherwise(
        F.concat(whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest)))
    a = F.abs(x)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("nan"))
            .when(x == float("inf"), F.lit("inf"))
            .when(x == float("-inf"), F.lit("-inf"))
            .when(expo.isNull(), java)
            .when((a >= 1e-4) & (a < 1e16), F.concat(sign, plain))
            .otherwise(sci))


def csv_text_columns(df: DataFrame) -> DataFrame:
    """Every column as the text a Python CSV export writes for it.

    Booleans become True/False, times ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``
    (without the fraction when it is zero), doubles their shortest round-trip form, integers plain; NULL stays NULL
    (written as an empty field). Text is not touched.
    """
    out = []
    for f in df.schema.fields:
        c, t = F.col(f"`{f.name}`"), f.dataType
        if isinstance(t, T.BooleanType):
            v = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(t, T.TimestampType):
            v = F.replace(F.date_format(c, ISO_MICROS), F.lit(".000000"), F.lit(""))
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            v = python_float_text(c)
        elif isinstance(t, T.StringType):
            v = c
        else:
            v = c.cast("string")
        out.append(v.alias(f.name))
    return df.select(*out)


CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as UTF-8 CSV with a header line in every part file.

    Fields holding a comma, a double quote or a line break are quoted, with
    inner quotes doubled; NULL and empty text are empty fields.
    """
    csv_text_columns(df).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_lines(spark, path: str, key: str, header: list[str]) -> DataFrame:
    """Read a written CSV folder back as text: ``key`` (first field) and the record, which may span lines."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    read = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", maxCharsPerColumn="-1").csv(path)
    fields = [F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in header]
    quoted = [F.when(f.rlike('[,"\\r\\n]'), F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"')))
              .otherwise(f) for f in fields]
    return read.select(F.col(f"`{key}`").cast("bigint").alias(key), F.concat_ws(",", *quoted).alias("csv_line"))
