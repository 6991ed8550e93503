"""Parse JSON payloads that may be malformed."""

from castnet.functions.literals import quote


def parse_json_values(text: str, fields: str, single_quotes: bool = False) -> str:
    """Parse JSON using the struct field list `fields`. Pass the result to `extract_single_object`.

    `from_json` stops after the first value and ignores trailing content. To detect this, the text
    is wrapped in an array ending in a sentinel, which is reached only if the text is well-formed.
    """
    schema = quote(f"array<struct<{fields}, _end: boolean>>")
    options = f"map('allowSingleQuotes', '{str(single_quotes).lower()}')"
    return f"""from_json('[' || {text} || ',{{"_end":true}}]', {schema}, {options})"""


def extract_single_object(values: str) -> str:
    """Return the struct from `parse_json_values`, or null unless the text was exactly one object."""
    return f"if(size({values}) = 2 AND get({values}, 1)._end, get({values}, 0), NULL)"


def json_string(variant: str) -> str:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return (
        f"if(schema_of_variant({variant}) = 'STRING', cast({variant} AS string), NULL)"
    )
