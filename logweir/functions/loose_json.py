"""Schemaless parsing of JSON objects whose keys and value types are not known in advance.

``from_json`` into a string map loses whether "200.7" was a number or a string, reformats numbers,
and ignores trailing content. So before parsing, a regular expression adds *type tags* to the values
that would lose information. The number ``1.50`` becomes the string ``"|1.50|"``, and a string that
could be mistaken for another type, such as ``"true"``, becomes ``"||true"``. A parsed object is a
map from keys to these encoded values; decode them with the ``as_`` functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from logweir.functions.sql import quoted

# Patterns for a JSON string body and a JSON number. Possessive quantifiers prevent backtracking.
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

# A string that needs no tag: a key, or a value that does not start like a tag, object, array, boolean or escape.
_PLAIN_STRING = rf'"(?:(?![|{{\[tf\\]){_STRING_BODY}"|{_STRING_BODY}"(?=\s*:))'
# Anchored at the end of the previous match. Groups: (1) text needing no tag, then (2) a string body or (3) a number.
_NEXT_TO_TAG = rf'\G((?:[^"0-9-]*+{_PLAIN_STRING})*+[^"0-9-]*+)(?:"({_STRING_BODY})"|({_NUMBER})(?!\s*:))'

# Reverses the tagging. Groups: (1) untagged text, then (2, 3) a tagged string with its quotes or (4) a tagged number.
_UNTAGGED_STRING = rf'"(?:(?!\|){_STRING_BODY}"|{_STRING_BODY}"(?=:))'
_NEXT_TO_UNTAG = rf'\G((?:[^"]*+{_UNTAGGED_STRING})*+[^"]*+)(?:(")\|\|({_STRING_BODY}")|"\|([^|]++)\|")'

# A compact object of strings without escapes, which covers nearly all archived data.
_SIMPLE_STRING = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_OBJECT = rf"^\{{{_SIMPLE_STRING}:{_SIMPLE_STRING}(?:,{_SIMPLE_STRING}:{_SIMPLE_STRING})*+\}}\z"

_ESCAPED_SURROGATES = r"\\uD[89AB][0-9A-F]{2}\\uD[C-F][0-9A-F]{2}"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _add_type_tags(text: str) -> str:
    return f"""regexp_replace({text}, r'{_NEXT_TO_TAG}', '$1"|$3|$2"')"""


def _strip_type_tags(text: str) -> str:
    return f"regexp_replace({text}, r'{_NEXT_TO_UNTAG}', '$1$2$3$4')"


def _nested_to_json(nested: str) -> str:
    """Return a nested value as compact JSON, unescaping surrogate pairs (characters above U+FFFF)."""
    return rf"""aggregate(
        array_distinct(regexp_extract_all({nested}, r'{_ESCAPED_SURROGATES}', 0)),
        {_strip_type_tags(nested)},
        (plain, pair) -> replace(plain, pair, decode(unhex(replace(pair, r'\u', '')), 'UTF-16BE')))"""


def _parse_single_value(
    tagged: str, data_type: str, sentinel: str, parsed_sentinel: str, result: str
) -> str:
    """Parse exactly one value by requiring the sentinel "|", which tagging never produces, to directly follow it."""
    parsed = f"from_json(concat('[', {tagged}, ',{sentinel}]'), 'array<{data_type}>', {_STRICT_JSON_OPTIONS})"
    return f"transform(array({parsed}), p -> CASE WHEN size(p) = 2 AND {parsed_sentinel} = '|' THEN {result} END)[0]"


def _deduplicate_keys(members: str) -> str:
    keys = f"map_keys({members})"
    is_last = f"NOT array_contains(slice({keys}, i + 2, size({members})), entry.key)"
    return f"""if(size(array_distinct({keys})) = size({members}), {members},
        map_from_entries(filter(map_entries({members}), (entry, i) -> {is_last})))"""


def parse_object(text: str) -> str:
    """Parse ``text`` into a map, or null unless it is exactly one JSON object. Duplicate keys keep the last value."""
    return _parse_single_value(
        _add_type_tags(text),
        "map<string,string>",
        '{"":"|"}',
        "p[1]['']",
        _deduplicate_keys("p[0]"),
    )


def may_contain_keys(text: str, keys: Sequence[str]) -> str:
    """Build a cheap prefilter: ``text`` can only contain a key if it has the literal key or an escape sequence."""
    return " OR ".join(
        f"contains({text}, {quoted(substring)})" for substring in (*keys, "\\")
    )


def parse_members(text: str, keys: Sequence[str]) -> str:
    """Parse like ``parse_object``, but only for reading ``keys``, so most inputs can skip the JSON parser.

    Fast path: in a compact object of escape-free strings, read from a key's last occurrence to the closing quote.
    """
    entries = []
    for key in keys:
        key_prefix = quoted(f'"{key}":"')
        value = (
            f"""substring_index(substring_index({text}, {key_prefix}, -1), '"', 1)"""
        )
        entries.append(
            f"{quoted(key)}, CASE WHEN contains({text}, {key_prefix}) THEN concat('||', {value}) END"
        )
    is_simple = (
        f"{text} RLIKE r'{_SIMPLE_OBJECT}'"
        if all(map(str.isidentifier, keys))
        else "false"
    )
    return f"if({is_simple}, map({', '.join(entries)}), {parse_object(text)})"


def parse_elements(text: str) -> str:
    """Parse a JSON array, treating a single object as a one-element array. Return null for anything else."""
    is_object = rf"({text} RLIKE r'^[ \t\r\n]*+\{{')"
    array_json = f"concat(if({is_object}, '[', ''), {_add_type_tags(text)}, if({is_object}, ']', ''))"
    return _parse_single_value(
        array_json,
        "array<string>",
        '["|"]',
        "get(p[1], 0)",
        f"if(size(p[0]) > 1 AND {is_object}, NULL, p[0])",
    )


def get_member(members: str, key: str) -> str:
    """Return the value for ``key``, or null if it is missing or JSON null."""
    return f"{members}[{quoted(key)}]"


def as_object(value: str) -> str:
    """Return a JSON object's members as a map, or null for any other type."""
    parsed = f"CASE WHEN startswith({value}, '{{') THEN from_json({value}, 'map<string,string>') END"
    return f"transform(array({parsed}), parsed -> {_deduplicate_keys('parsed')})[0]"


def as_string(value: str) -> str:
    """Return the content of a JSON string, or null for any other type."""
    return f"""CASE WHEN startswith({value}, '||') THEN substr({value}, 3)
        WHEN left({value}, 1) NOT IN ('|', '{{', '[', 't', 'f') THEN {value} END"""


def as_number(value: str) -> str:
    """Return a JSON number as a double, or null for any other type."""
    is_number = f"startswith({value}, '|') AND NOT startswith({value}, '||')"
    return f"CASE WHEN {is_number} THEN try_cast(replace({value}, '|') AS double) END"


def as_text(value: str) -> str:
    """Return a string's content, a number's original literal, or the compact JSON of any other value."""
    return f"""CASE WHEN (left({value}, 1) IN ('|', '{{', '[')) IS NOT TRUE THEN {value}
        WHEN startswith({value}, '||') THEN substr({value}, 3)
        WHEN startswith({value}, '|') THEN replace({value}, '|')
        ELSE {_nested_to_json(value)} END"""


def _exclude_keys(members: str, keys: Iterable[str], condition: str) -> str:
    return f"map_filter({members}, (k, v) -> k NOT IN ({', '.join(map(quoted, keys))}) AND {condition})"


def get_extra_members(members: str, known_keys: Iterable[str]) -> str:
    """Return a map of the non-null members not in ``known_keys``, with each value as untagged text."""
    return f"transform_values({_exclude_keys(members, known_keys, 'v IS NOT NULL')}, (k, v) -> {as_text('v')})"


def render_object(members: str, replacements: Mapping[str, str]) -> str:
    """Serialize the object to compact JSON with string ``replacements`` applied. A null replacement omits its key.

    Spark serializes the strings, numbers and nulls in one call. Other values are already JSON and are appended.
    """
    is_json = "(left(v, 1) IN ('{', '[', 't', 'f')) IS TRUE"
    replacement_fields = ", ".join(
        f"{quoted(key)}, concat('||', {text})" for key, text in replacements.items()
    )
    scalars = f"""array(
        btrim(to_json({_exclude_keys(members, replacements, f"NOT {is_json}")}), '{{}}'),
        btrim(to_json(named_struct({replacement_fields}), map('ignoreNullFields', 'true')), '{{}}'))"""
    raw_json_entries = f"""transform(map_entries({_exclude_keys(members, replacements, is_json)}),
        e -> concat(btrim(to_json(array(e.key)), '[]'), ':', e.value))"""
    tagged = f"concat('{{', array_join(array_remove(concat({scalars}, {raw_json_entries}), ''), ','), '}}')"
    return _strip_type_tags(tagged)
