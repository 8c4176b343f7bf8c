"""Utilities for reading and writing delimited files with headers, and for parsing individual lines."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from millrace.functions.names import quoted
from millrace.functions.text import number_sql, to_number
from millrace.operators.schemas import as_struct
from millrace.sources.files import read_files
from millrace.sources.folder import Folder

# A Unicode noncharacter, used as the reader's nullValue so that quoted empty fields stay empty strings.
_NULL_SENTINEL = "\uffff"


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect. Fields may be double-quoted, and embedded quotes are escaped by doubling them.

    With ``keep_empty``, ``""`` is read as an empty string rather than null. With ``multiline``, fields may
    contain line breaks, but files are no longer splittable, so each is read by a single task.
    """

    delimiter: str = ","
    keep_empty: bool = False
    multiline: bool = False

    @property
    def write_options(self) -> dict[str, str]:
        """Options for Spark's CSV writer, with its default whitespace trimming disabled."""
        return {
            "sep": self.delimiter,
            "header": "true",
            "escape": '"',
            "dateFormat": "yyyy-MM-dd",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }

    @property
    def read_options(self) -> dict[str, str]:
        """Options for Spark's CSV reader."""
        null_options = {"nullValue": _NULL_SENTINEL} if self.keep_empty else {}
        return {
            **self.write_options,
            **null_options,
            "multiLine": str(self.multiline).lower(),
        }

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        strict: bool = False,
    ) -> DataFrame:
        """Read files, matching columns by position. Malformed or missing fields become null, or raise if ``strict``."""
        mode = "FAILFAST" if strict else "PERMISSIVE"
        df = read_files(
            spark,
            path,
            "csv",
            with_decimals_as_text(schema),
            mode=mode,
            **self.read_options,
        )
        return cast_decimals(df, schema, strict=strict)

    def header(self, spark: SparkSession, path: str) -> list[str]:
        """Return the column names from one file's header, or an empty list if there are no files."""
        if (
            not Folder(spark, path).has()
            or not read_files(spark, path, "text").inputFiles()
        ):
            return []
        return read_files(spark, path, "csv", **self.read_options).columns

    def append(self, df: DataFrame, folder: str) -> None:
        """Append rows to a folder as new CSV files, each with a header."""
        df.write.options(**self.write_options).csv(folder, mode="append")

    def parse(self, line: Column | str, schema: str) -> Column:
        """Parse a line into a struct using the same rules as :meth:`read`."""
        parsed = F.from_csv(
            line,
            with_decimals_as_text(schema).toDDL(),
            {**self.write_options, "header": "false"},
        )

        def cast_fields(row: Column) -> Column:
            return F.struct(
                *(
                    _parse_decimal(row[field.name], field).alias(field.name)
                    for field in as_struct(schema)
                )
            )

        return (
            F.transform(F.array(parsed), cast_fields)[0]
            if any(map(_is_floating_point, as_struct(schema)))
            else parsed
        )

    def split(self, line: Column | str) -> Column:
        """Split a line into an array of strings. Use this when the number of fields is unknown."""
        separator = re.escape(self.delimiter)
        field_pattern = rf'{separator}((?:"(?:[^"]++|"")*+"?)?[^{separator}]*+)'
        raw_fields = F.regexp_extract_all(
            F.concat(F.lit(self.delimiter), line), F.lit(field_pattern), 1
        )
        has_quotes = F.contains(line, F.lit('"'))
        return F.when(has_quotes, F.transform(raw_fields, _unquote)).otherwise(
            F.split(line, separator)
        )


def with_decimals_as_text(schema: StructType | str) -> StructType:
    """Retype floating-point fields as strings, since Spark's CSV reader accepts ``12d``, ``0x1p3`` and ``NaN``."""
    return StructType(
        [
            StructField(f.name, StringType()) if _is_floating_point(f) else f
            for f in as_struct(schema)
        ]
    )


def cast_decimals(
    df: DataFrame, schema: StructType | str, *, strict: bool = False
) -> DataFrame:
    """Restore types replaced by :func:`with_decimals_as_text`. Invalid numbers become null, or raise if ``strict``."""
    float_fields = filter(_is_floating_point, as_struct(schema))
    return df.withColumns(
        {
            field.name: _parse_decimal(F.col(quoted(field.name)), field, strict)
            for field in float_fields
        }
    )


def cast_decimals_sql(schema: StructType | str) -> str:
    """Return the SQL equivalent of :func:`cast_decimals` as a SELECT list for a view."""

    def build_select_expr(field: StructField) -> str:
        name = quoted(field.name)
        return (
            f"CAST({number_sql(name)} AS {field.dataType.simpleString()}) AS {name}"
            if _is_floating_point(field)
            else name
        )

    return ", ".join(map(build_select_expr, as_struct(schema)))


def _is_floating_point(field: StructField) -> bool:
    return isinstance(field.dataType, (FloatType, DoubleType))


def _parse_decimal(value: Column, field: StructField, strict: bool = False) -> Column:
    if not _is_floating_point(field):
        return value
    number = to_number(value).cast(field.dataType)
    parse_error = F.when(
        value.isNotNull(),
        F.raise_error(F.concat(F.lit(f"{field.name} is no number: "), value)),
    )
    return F.coalesce(number, parse_error) if strict else number


def _unquote(field: Column) -> Column:
    quoted_pattern = r'(?s)\A"(.*)"\z'
    content = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(quoted_pattern), content).otherwise(field)
