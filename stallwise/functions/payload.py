"""SQL expression builders for extracting form fields from a request's JSON payload.

``PARSED_PAYLOAD`` parses the payload once into a map; the other expressions expect it in a column named ``form``.
"""

from __future__ import annotations

from stallwise.functions.conditions import first_match, exceeds_max_length
from stallwise.schema import Field

# from_json ignores trailing content after the first value, so the payload is parsed as the first element of a
# two-element array. The second element is a sentinel holding the payload's hash, which no payload can contain. It is
# reached only if the whole payload is a single JSON value. The result is null unless that value is an object.
PARSED_PAYLOAD = """
    transform(
        array(from_json(
            concat('[', payload, ',{"end":"', sha2(payload, 256), '"}]'),
            'array<map<string,string>>',
            map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')
        )),
        parsed -> IF(size(parsed) = 2 AND get(parsed, 1)['end'] = sha2(payload, 256), get(parsed, 0), NULL)
    )[0]
"""

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *\z"


def raw_field_value(field: Field) -> str:
    """Return the field's raw string value. A missing field takes its default; an explicit null stays null."""
    value_expr = f"form['{field.name}']"
    if field.default is None:
        return value_expr
    return f"IF(NOT map_contains_key(form, '{field.name}'), string({field.default}), {value_expr})"


def typed_field_value(field: Field) -> str:
    """Cast the field to its declared type, rounding half away from zero. Values that cannot be cast become null."""
    if field.type == "string":
        return raw_field_value(field)
    return f"IF({_is_numeric(field)}, try_cast(trim({raw_field_value(field)}) AS {field.type}), NULL)"


def field_type_error(field: Field) -> str:
    """Return the field's type error code (``too_long``, ``unreadable`` or ``overflow``), or null if it is valid."""
    if field.type == "string":
        return first_match(too_long=exceeds_max_length(field, raw_field_value(field)))
    return first_match(
        unreadable=f"NOT {_is_numeric(field)}",
        overflow=f"{raw_field_value(field)} IS NOT NULL AND {typed_field_value(field)} IS NULL",
    )


def _is_numeric(field: Field) -> str:
    pattern = _INTEGER_PATTERN if field.type == "int" else _DECIMAL_PATTERN
    return f"({raw_field_value(field)} RLIKE r'{pattern}')"
