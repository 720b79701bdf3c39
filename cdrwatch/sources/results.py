"""Decode published results, whose JSON format varies between scorer versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cdrwatch.functions.messages import json_key
from cdrwatch.functions.numbers import DECIMAL_PATTERN, finite_or_null, floor_to_integer
from cdrwatch.functions.sql import aliased_columns
from cdrwatch.schema import ACTIVITIES, FIELD_TYPES, FIELDS, KEY_FIELDS

_NUMERIC_FIELDS = (*FIELDS, "error")
_FLAG_KEYS = ("is_anomaly", "isanomaly")

# Fast path: nearly every result is a flat object of numbers and booleans, which can be read without a JSON parser.
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_FLAT_MEMBER = rf'"\w++": ?(?:{_JSON_NUMBER}|"{_JSON_NUMBER}"|true|false)'
_FLAT_OBJECT = rf"\A\{{{_FLAT_MEMBER}(?:, ?{_FLAT_MEMBER})*+\}}\z"

# A string map preserves duplicate keys in order but can't distinguish JSON true from "true", so the quoted form,
# including its Unicode-escaped variants, is replaced first. The parser ignores text after the first value, so the
# payload is wrapped in an array that must end with a sentinel: the payload's own hash, which it can't contain.
_QUOTED_TRUE = (
    '"' + "".join(rf"(?:{letter}|\\u{ord(letter):04x})" for letter in "true") + '"'
)
_PARSE_JSON_SQL = f"""from_json(
    concat('[', regexp_replace(payload, r'{_QUOTED_TRUE}', '"quoted"'), ',{{"end":"', sha2(payload, 256), '"}}]'),
    'array<map<string, string>>', map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
_IS_SINGLE_VALUE_SQL = "size(_parsed) = 2 AND _parsed[1]['end'] = sha2(payload, 256)"


def _with_json_members(messages: DataFrame) -> DataFrame:
    """Add `_members`, the payload's top-level JSON members as a lowercase `,key:value,key:value` string.

    Values other than decimals and booleans are left empty. The column is null unless the payload is a single object.
    """
    flat_sql = """replace(replace(btrim(payload, '{}'), '"'), ' ')"""
    parsed_sql = rf"""array_join(
        transform(filter(map_entries(_parsed[0]), member -> member.key RLIKE r'\A\w++\z'),
                  member -> concat(member.key, ':',
                                   IF(member.value RLIKE r'\A(?:true|{DECIMAL_PATTERN})\z', member.value, ''))),
        ',')"""
    members_sql = f"CASE WHEN _is_flat THEN {flat_sql} WHEN {_IS_SINGLE_VALUE_SQL} THEN {parsed_sql} END"
    return (
        messages.selectExpr("*", f"payload RLIKE r'{_FLAT_OBJECT}' AS _is_flat")
        .selectExpr("*", f"IF(_is_flat, NULL, {_PARSE_JSON_SQL}) AS _parsed")
        .selectExpr("*", f"concat(',', lower({members_sql})) AS _members")
    )


def _last_value_sql(key: str) -> str:
    """Return SQL for the last value of `key` in `_members`, or an empty string if the key is missing."""
    return f"substring_index(substring_index(_members, ',{key}:', -1), ',', 1)"


def decode_results(messages: DataFrame, id_key: str | None = None) -> DataFrame:
    """Replace `payload` with `readable`, the eight record fields, `error`, `is_anomaly` and `whole`.

    A payload that isn't a single complete JSON object yields no values. Top-level keys are case-insensitive
    and the last duplicate wins. Numbers may be quoted, and are null if missing, unparseable or not
    finite. Square, time and country are floored; `whole` is true if none of them had a fractional part.
    `is_anomaly` requires JSON true under the key `is_anomaly` or `IsAnomaly`.
    If `id_key` is given, the integer under that key is also added, or null if there is none.
    """
    passthrough_cols = [name for name in messages.columns if name != "payload"]
    id_exprs = (
        {id_key: f"try_cast({_last_value_sql(id_key)} AS bigint)"} if id_key else {}
    )
    raw_exprs = {
        f"_{name}": _last_value_sql(json_key(name)) for name in _NUMERIC_FIELDS
    } | id_exprs
    flag_sql = " OR ".join(f"{_last_value_sql(key)} <=> 'true'" for key in _FLAG_KEYS)
    cast_exprs = {
        name: f"IF(_{name} IN ('', 'true', 'false'), NULL, double(_{name}))"
        for name in _NUMERIC_FIELDS
    }
    return (
        _with_json_members(messages)
        .select(
            *passthrough_cols,
            *aliased_columns(
                readable="_members IS NOT NULL", is_anomaly=flag_sql, **raw_exprs
            ),
        )
        .select("*", *aliased_columns(**cast_exprs))
        .withColumns(
            {
                **{
                    name: floor_to_integer(name, f"_{name}", FIELD_TYPES[name])
                    for name in KEY_FIELDS
                },
                **{name: finite_or_null(name) for name in (*ACTIVITIES, "error")},
                "whole": expr(
                    " AND ".join(f"{name} = rint({name})" for name in KEY_FIELDS)
                ),
            }
        )
        .select(
            *passthrough_cols,
            "readable",
            *_NUMERIC_FIELDS,
            "is_anomaly",
            "whole",
            *id_exprs,
        )
    )


def deduplicate_results(messages: DataFrame) -> DataFrame:
    """Decode results and deduplicate them by `result_id`. Decoding first avoids shuffling large payloads."""
    return decode_results(messages.select("result_id", "payload")).dropDuplicates(
        ["result_id"]
    )
