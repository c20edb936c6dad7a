"""SQL string helpers shared by the other expression builders."""

from collections.abc import Mapping
from datetime import date, datetime


def literal(value: str | int | float | date) -> str:
    """Format a Python value as a SQL literal."""
    match value:
        case str():
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            )
            return f"'{escaped}'"
        case datetime():
            return f"TIMESTAMP '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case float():
            return f"double('{float(value)!r}')"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for {value!r}")


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {expr}' for name, expr in fields.items())})"


def first_matching_label(rules: Mapping[str, str], default: str | None = None) -> str:
    """Build a CASE expression that returns the label of the first matching rule."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules.items()
    )
    return f"CASE {branches} ELSE {'NULL' if default is None else literal(default)} END"


def lookup(key: str, mapping: Mapping, value_type: str) -> str:
    """Look up `key` in a small map literal. Returns null if the key is missing."""
    pairs = ", ".join(
        f"{literal(name)}, {literal(value)}" for name, value in mapping.items()
    )
    return f"try_element_at(CAST(map({pairs}) AS map<string, {value_type}>), {key})"


def is_blank(text: str) -> str:
    return f"coalesce({text}, '') = ''"


def ascending_sequence(start: str, end: str, step: str | None = None) -> str:
    """Return an ascending sequence from `start` to `end` inclusive, or null if `end` < `start`."""
    return f"IF({start} <= {end}, sequence({start}, {end}{f', {step}' if step else ''}), NULL)"
