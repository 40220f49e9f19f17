"""Column expressions for parsing the TSV dialect of the dumps.

Records end at LF, CRLF or the end of the input, and fields are tab-delimited. A field that starts with a quote extends
to its closing quote; inside it, tabs and line breaks are literal and a doubled quote is an escaped quote. Other quotes
and all backslashes are literal. The patterns use possessive quantifiers to match in linear time and constant stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
# A quote in the middle of a field is literal; any other quote opens a quoted value.
_QUOTE = rf'(?<=[^\t\n])"|"{_QUOTED_CONTENT}"'
_FIELD = rf'(?:[^"\t]++|{_QUOTE})*+'
_RECORD = rf'(?:[^"\r\n]++|\r(?!\n)|{_QUOTE})*+'
_RECORD_END = r"(?:\r?\n|\z)"
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_RECORD}){_RECORD_END}"
_BALANCED_QUOTES = rf'(?:[^"]++|{_QUOTE})*+\z'
# When skipping a pruned field containing only quotes, Spark's CSV parser overruns to the next quote
# if that quote is followed by a tab.
_QUOTE_OVERRUN = r'(?:"")++\t[^"]*+"(?:\t|\z)'
_PLAIN_FIELD = rf'(?:(?!{_QUOTE_OVERRUN})"{_QUOTED_CONTENT}"|(?!")[^\t]*+)'


def is_plain_record(line: Column) -> Column:
    """Check whether a line is one complete record that Spark's CSV reader parses the same way as this dialect.

    False for lines with an unclosed quote, text after a closing quote, a CR or NUL, or only spaces and tabs.
    """
    has_valid_quoting = ~line.contains('"') | line.rlike(
        rf"\A{_PLAIN_FIELD}(?:\t{_PLAIN_FIELD})*+\z"
    )
    has_content = (line >= "!") | line.rlike(r"[^\x00-\x20]")
    return has_valid_quoting & has_content & ~line.contains("\r") & ~line.contains("\0")


def records(text: Column) -> Column:
    """Split text into records, skipping empty lines and stopping at the first unclosed quote."""
    return F.regexp_extract_all(text, F.lit(_NEXT_RECORD), 1)


def fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit("\t"), record), F.lit(rf"\G\t({_FIELD})"), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, "\t"))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Unquoted fields are unchanged."""
    content = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def header(text: Column) -> Column:
    """Return the unquoted fields of the first record, or an empty array if there is no complete record."""
    first_record = F.regexp_extract(text, _NEXT_RECORD, 1)
    return F.when(
        first_record != "", F.transform(fields(first_record), unquote)
    ).otherwise(F.array())


def ends_in_quotes(text: Column, starts_in_quotes: bool = False) -> Column:
    """Check whether the text ends inside a quoted field."""
    if starts_in_quotes:
        return ~text.contains('"') | ~text.rlike(
            rf'\A{_QUOTED_CONTENT}"{_BALANCED_QUOTES}'
        )
    return text.contains('"') & ~text.rlike(rf"\A{_BALANCED_QUOTES}")


def extract_record_continuation(text: Column) -> Column:
    """Extract the rest of the record from text that starts inside a quoted field, or '' if the record does not end."""
    return F.regexp_extract(text, rf'\A{_QUOTED_CONTENT}"{_RECORD}{_RECORD_END}', 0)
