"""Lenient line-by-line CSV parsing.

Spark's CSV reader accepts lines with misplaced quotes and drops lines that contain only spaces.
A raw load must skip the former and keep the latter, so lines are read as text, then validated
and split here with regular expressions that run in linear time.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankmart.functions.text import matches


@dataclass(frozen=True)
class CsvFormat:
    """The CSV dialect of uploaded files.

    Attributes:
        delimiter: Field separator.
        quote: Quote character. It opens a quoted field only at the start of the field, and is
            escaped inside one by doubling.
        header: Whether each file's first line is a header. Its contents are ignored.
        null_tokens: Field values, quoted or not, that load as null.
        line_end: Line terminator. By default LF, CRLF and CR are all accepted.
    """

    delimiter: str = ","
    quote: str = '"'
    header: bool = True
    null_tokens: tuple[str, ...] = ("", "NULL")
    line_end: str | None = None

    def is_broken(self, line: Column) -> Column:
        """Check for an empty line, an unterminated quoted field or text after a closing quote."""
        delimiter = re.escape(self.delimiter)
        quote = re.escape(self.quote)
        field_pattern = f"(?:{self._quoted_field}|(?!{quote})[^{delimiter}]*+)"
        is_well_formed = matches(
            line, f"{field_pattern}(?:{delimiter}{field_pattern})*+"
        )
        return (line == "") | (line.contains(self.quote) & ~is_well_formed)

    def split(self, line: Column) -> Column:
        """Split a well-formed line into fields, preserving their quotes."""
        delimiter = re.escape(self.delimiter)
        field_pattern = F.lit(f"{delimiter}({self._quoted_field}|[^{delimiter}]*+)")
        regex_fields = F.regexp_extract_all(
            F.concat(F.lit(self.delimiter), line), field_pattern, 1
        )
        return F.when(line.contains(self.quote), regex_fields).otherwise(
            F.split(line, delimiter)
        )

    def value(self, field: Column) -> Column:
        """Unquote a field returned by ``split`` and convert null tokens to null."""
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        unquoted = F.replace(inner, F.lit(self.quote * 2), F.lit(self.quote))
        quoted_nulls = (self.quote + token + self.quote for token in self.null_tokens)
        return (
            F.when(field.isin(*self.null_tokens, *quoted_nulls), None)
            .when(field.startswith(self.quote), unquoted)
            .otherwise(field)
        )

    @property
    def _quoted_field(self) -> str:
        quote = re.escape(self.quote)
        return f"{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}"


def parse_lines(
    lines: DataFrame, schema: StructType, csv: CsvFormat, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the ``line_text`` column and map its fields to the schema by position.

    Empty and malformed lines are skipped, missing fields become null and extra fields are dropped.
    The columns in ``keep`` are passed through ahead of the parsed columns.
    """
    line = F.col("line_text")
    fields_df = lines.filter(~csv.is_broken(line)).select(
        *keep, csv.split(line).alias("_fields")
    )
    parsed_columns = (
        csv.value(F.get("_fields", position)).cast(field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    )
    return fields_df.select(*keep, *parsed_columns)
