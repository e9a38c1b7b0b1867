"""Strict parsing of JSON stored in string columns."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    transform,
    when,
)

from tillhouse.functions import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# The key is random so that input cannot close the JSON envelope and inject one of its own.
_SENTINEL = f"seal_{uuid4().hex}"

_INEXACT_NUMBER = r"[-.eE][-+]?\d++\s*+[,\]}]"
_STRING_OR_NUMBER = (
    r'"((?:[^"\\]++|\\.)*+)"'
    r"|(?<![-+.\w])(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,\]}])"
)


def string_struct_schema(field_names: Iterable[str]) -> str:
    """Build a DDL struct schema that reads the given JSON fields as strings, regardless of their JSON type."""
    return "struct<" + ", ".join(f"`{name}`: string" for name in field_names) + ">"


def parse_json_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON string, returning null unless it is exactly one complete document matching ``schema``.

    On its own, ``from_json`` returns partial results for malformed documents and ignores trailing content. The input
    is therefore wrapped in an envelope and accepted only if the sentinel key immediately follows the document.
    Numbers are preserved exactly as written.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}": {{"document": '),
        _quote_inexact_numbers(text),
        lit(f', "{_SENTINEL}": null}}}}'),
    )
    parsed = from_json(
        wrapped,
        f"{_SENTINEL} map<string, {schema}>, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_document(envelope: Column) -> Column:
        is_valid = envelope["broken"].isNull() & (
            map_keys(envelope[_SENTINEL]) == lit(["document", _SENTINEL])
        )
        return when(is_valid, envelope[_SENTINEL]["document"])

    # Bind the envelope to a lambda variable so the JSON is parsed only once, however often it is referenced.
    return get(transform(array(parsed), extract_document), 0)


def get_json_field(text: ColumnOrName, field_name: str) -> Column:
    """Extract one field from a well-formed JSON object as a string."""
    return parse_json_strict(text, string_struct_schema([field_name]))[field_name]


def _quote_inexact_numbers(text: ColumnOrName) -> Column:
    """Quote a document's numbers if Spark would parse any of them as a double. JSON validity is unchanged."""
    text = as_column(text)
    return when(
        text.rlike(_INEXACT_NUMBER), regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"')
    ).otherwise(text)
