"""Column expressions for parsing and formatting raw CSV records.

Fields are comma-delimited. A field that starts with a double quote may contain commas, line breaks
and escaped (doubled) quotes; a quote anywhere else is a literal, as in ``24" screen``. Unlike
``from_csv``, these expressions need no fixed column count, so files with different headers can be
read in a single scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_STRICT_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'
_COMMA_AND_FIELD = rf',((?:"{_QUOTED_TEXT})?+[^,]*+)'
_BYTE_ORDER_MARK = "\ufeff"


def split_raw_fields(record: str) -> Column:
    """Split a record into an array of fields, preserving quotes."""
    return F.expr(_raw_fields_sql(record))


def unquote(field: str) -> Column:
    """Unquote a field from ``split_raw_fields``. Improperly quoted fields are left unchanged."""
    return F.expr(_unquote_sql(field))


def split_fields(record: str) -> Column:
    """Split a record into an array of fields, unquoted but otherwise unchanged."""
    return F.expr(
        f"transform({_raw_fields_sql(record)}, field -> {_unquote_sql('field')})"
    )


def parse_header(record: str) -> Column:
    """Split a header record into fields, stripping any leading byte-order mark."""
    return split_fields(f"regexp_replace({record}, '^{_BYTE_ORDER_MARK}', '')")


def join_fields(fields: Column | str) -> Column:
    """Build a CSV record with every field quoted; the inverse of ``split_fields``."""
    quote = F.lit('"')
    quoted = F.transform(
        fields,
        lambda field: F.concat(quote, F.replace(field, quote, F.lit('""')), quote),
    )
    return F.array_join(quoted, ",")


def ends_inside_quotes(line: Column | str) -> Column:
    """Check whether a record starting on this line continues onto the next line."""
    is_complete = F.rlike(line, F.lit(rf"^{_FIELD}(?:,{_FIELD})*+\z"))
    return F.contains(line, F.lit('"')) & ~is_complete


def is_well_quoted(record: Column | str) -> Column:
    """Check that every quote and line break in the record is inside a properly quoted field."""
    return F.rlike(record, F.lit(rf"^{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z"))


def _raw_fields_sql(record: str) -> str:
    quote_aware_split = f"regexp_extract_all(',' || {record}, '{_COMMA_AND_FIELD}')"
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def _unquote_sql(field: str) -> str:
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if({field} LIKE '"%"', replace({inner}, '""', '"'), {field})"""
