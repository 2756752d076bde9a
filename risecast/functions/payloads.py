"""Strict parsing and lossless serialization of JSON bar payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from risecast.functions.dates import parse_iso_date, parse_vendor_date
from risecast.functions.evaluation import bind
from risecast.schemas import BAR_VALUE_COLUMNS, double_fields_ddl

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
JSON_BAR_FIELDS = f"time string, {double_fields_ddl(BAR_VALUE_COLUMNS)}"
# Spark serializes NaN and infinities as these quoted strings, and parses them back as numbers.
QUOTED_NON_FINITE = r':\s*"(NaN|[+-]?Infinity|[+-]INF)"'


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as exactly one JSON value of the given DDL type, or return null.

    A field with a mismatched type becomes null without affecting the others. On its own,
    ``from_json`` ignores trailing content and accepts a single object as an array. Wrapping the
    input in an envelope prevents both. The parsed envelope must contain only its own two keys.
    The second is a hash of the input, so the input cannot close the envelope early.
    """

    def parse(json_str: Column) -> Column:
        hash_key = F.xxhash64(json_str).cast("string")

        def extract_single_value(envelope: Column) -> Column:
            values = F.get(F.map_values(envelope), 0)
            has_expected_keys = F.map_keys(envelope) == F.array(
                F.lit("values"), hash_key
            )
            return F.when(has_expected_keys & (F.size(values) == 1), values[0])

        wrapped = F.concat(
            F.lit('{"values":['), json_str, F.lit('],"'), hash_key, F.lit('":[]}')
        )
        schema = f"map<string, array<{data_type}>>"
        return bind(F.from_json(wrapped, schema, JSON_OPTIONS), extract_single_value)

    return bind(text, parse)


def is_json_object(text: Column) -> Column:
    return parse_json_strict(text, "struct<success string>").isNotNull()


def parse_response_dates(body: Column) -> Column:
    """Parse each chartlist element's date, or return null if the response has no chartlist."""
    struct_times = _parse_chartlist(body, "struct<time string>")["time"]
    variant_times = F.transform(
        _parse_chartlist(body, "variant"),
        lambda element: F.try_variant_get(element, "$.time", "string"),
    )
    return F.transform(F.coalesce(struct_times, variant_times), parse_vendor_date)


def parse_response_bars(body: Column) -> Column:
    """Parse a history response into dated bars, preserving vendor order.

    Returns null unless the chartlist is an array of objects.
    """
    bars = _parse_chartlist(
        _sanitize_quoted_non_finite(body), f"struct<{JSON_BAR_FIELDS}>"
    )
    return F.transform(
        _null_unless_all_objects(bars),
        lambda bar: _build_dated_bar(bar, parse_vendor_date(bar["time"])),
    )


def parse_response_bars_with_extra_fields(body: Column) -> Column:
    """Like ``parse_response_bars``, but keep each bar's undeclared fields in a string map."""

    def add_extra_fields(bar: Column, fields: Column) -> Column:
        extra_fields = F.map_filter(
            fields, lambda name, _: ~name.isin("time", *BAR_VALUE_COLUMNS)
        )
        return bar.withField("other_fields", extra_fields)

    all_fields = _parse_chartlist(body, "map<string, string>")
    return F.zip_with(parse_response_bars(body), all_fields, add_extra_fields)


def parse_response_fields(body: Column) -> Column:
    """Parse each bar in a history response as a map from field name to variant value."""
    return _null_unless_all_objects(_parse_chartlist(body, "map<string, variant>"))


def parse_file_bars(content: Column) -> Column:
    """Parse a raw file's first line into dated bars, or null if it is not an array of objects."""
    first_line = F.substring_index(F.substring_index(content, "\n", 1), "\r", 1)
    bars = parse_json_strict(
        _sanitize_quoted_non_finite(first_line),
        f"array<struct<{JSON_BAR_FIELDS}, volume bigint>>",
    )
    return F.transform(
        _null_unless_all_objects(bars),
        lambda bar: _build_dated_bar(bar, parse_iso_date(bar["time"]), "volume"),
    )


def bar_to_json() -> Column:
    """Serialize the current row's bar as JSON in the raw file format."""
    return to_plain_json(
        F.struct(
            F.col("time").cast("string").alias("time"), *BAR_VALUE_COLUMNS, "volume"
        )
    )


def to_plain_json(record: Column) -> Column:
    """Serialize a struct as JSON with explicit nulls and unquoted NaN and infinities."""
    text = F.to_json(record, {"ignoreNullFields": "false"})
    return F.regexp_replace(text, QUOTED_NON_FINITE, ":$1")


def _parse_chartlist(body: Column, element_type: str) -> Column:
    return parse_json_strict(body, f"struct<chartlist array<{element_type}>>")[
        "chartlist"
    ]


def _sanitize_quoted_non_finite(text: Column) -> Column:
    """Replace quoted NaN and infinity values with JSON nulls.

    They are rare, so a much cheaper substring check runs before the regex.
    """

    def sanitize(raw: Column) -> Column:
        may_match = (
            raw.contains('NaN"') | raw.contains('Infinity"') | raw.contains('INF"')
        )
        sanitized = F.regexp_replace(raw, QUOTED_NON_FINITE, ":null")
        return F.when(may_match, sanitized).otherwise(raw)

    return bind(text, sanitize)


def _null_unless_all_objects(elements: Column) -> Column:
    return bind(elements, lambda array: F.when(F.forall(array, F.isnotnull), array))


def _build_dated_bar(bar: Column, date: Column, *extra_fields: str) -> Column:
    values = [bar[name].alias(name) for name in (*BAR_VALUE_COLUMNS, *extra_fields)]
    return F.struct(date.alias("time"), *values)
