"""Parse JSON Lines exports from analytics vendors into a common event schema."""

from pyspark.sql import DataFrame

from tierline.functions.frames import aggregate, with_columns, with_isolated_column
from tierline.functions.numeric import finite_or_null
from tierline.functions.times import from_epoch_seconds, is_valid_precise_time, to_time
from tierline.operators.configs import with_settings

AMPLITUDE = "amplitude"
MIXPANEL = "mixpanel"
VENDORS = (AMPLITUDE, MIXPANEL)

EVENT_COLUMNS = ("line_id", "company_id", "user_id", "event_name", "event_time")
DAILY_COUNT_KEYS = ("company_id", "vendor", "landed_date")
IS_MAPPED = "event_time IS NOT NULL"

# Unix timestamp of the last second of the year 9999.
_MAX_EPOCH_SECONDS = 253_402_300_799


def _text(path: str) -> str:
    return f"try_variant_get(document, '$[0].{path}', 'string')"


def _vendor_case_sql(**vendor_exprs: str) -> str:
    branches = " ".join(
        f"WHEN '{vendor}' THEN {expr}" for vendor, expr in vendor_exprs.items()
    )
    return f"CASE vendor {branches} END"


def _with_parsed_payload(lines: DataFrame) -> DataFrame:
    """Parse each payload as the first element of ``document``.

    The parser ignores trailing content after the first JSON value. To detect it, the payload is
    wrapped in an array with its own hash as a sentinel, which is the second element only if the
    payload has no trailing content.
    """
    # JSON allows duplicate keys, but Spark's parser only accepts them via a session config.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    hashed_lines = with_columns(lines, seal="xxhash64(payload)")
    return with_isolated_column(
        hashed_lines, "document", "try_parse_json(concat('[', payload, ',', seal, ']'))"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``event_name`` and ``event_time`` to every export line.

    ``event_time`` is null if the line is not exactly one JSON object with a valid timestamp, or
    if the vendor is unknown. Malformed lines never raise an error.
    """
    raw_times_df = with_columns(
        _with_parsed_payload(lines),
        epoch=_vendor_case_sql(
            mixpanel="try_variant_get(document, '$[0].properties.time')"
        ),
        written=_vendor_case_sql(amplitude=_text("event_time")),
    )
    seconds = "try_cast(epoch AS bigint)"
    is_valid_epoch = f"schema_of_variant(epoch) = 'BIGINT' AND {seconds} BETWEEN 0 AND {_MAX_EPOCH_SECONDS}"
    time_sql = _vendor_case_sql(
        mixpanel=f"if({is_valid_epoch}, {from_epoch_seconds(seconds)}, NULL)",
        amplitude=f"if({is_valid_precise_time('written')}, {to_time('written')}, NULL)",
    )
    is_fully_parsed = "try_variant_get(document, '$[1]', 'bigint') = seal"
    return with_columns(
        with_isolated_column(
            raw_times_df, "event_time", f"if({is_fully_parsed}, {time_sql}, NULL)"
        ),
        user_id=_vendor_case_sql(
            mixpanel=_text("properties.distinct_id"),
            amplitude=f"coalesce({_text('user_id')}, {_text('amplitude_id')})",
        ),
        event_name=_vendor_case_sql(
            mixpanel=_text("event"), amplitude=_text("event_type")
        ),
    )


def parse_lines_with_duration(
    lines: DataFrame, settings: DataFrame, *extra_settings: str
) -> DataFrame:
    """Apply ``parse_lines`` and add ``duration_seconds`` from each company's configured property.

    The property name is a literal key, even if it contains dots, and its value must be a JSON
    number. Amplitude lines have no duration. ``extra_settings`` are added in the same join.
    """
    enriched_lines = with_settings(
        lines, settings, ["duration_property", *extra_settings], spread_by=["payload"]
    )
    properties = "try_variant_get(document, '$[0].properties', 'map<string, variant>')"
    parsed_lines = with_columns(
        parse_lines(enriched_lines),
        duration=_vendor_case_sql(
            mixpanel=f"try_element_at({properties}, duration_property)"
        ),
    )
    is_numeric = "schema_of_variant(duration) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    duration_sql = finite_or_null("try_cast(duration AS double)")
    return with_columns(
        parsed_lines, duration_seconds=f"if({is_numeric}, {duration_sql}, NULL)"
    )


def count_daily_lines(parsed_lines: DataFrame) -> DataFrame:
    """Count mapped and rejected lines per company, vendor and landing date."""
    return aggregate(
        with_columns(parsed_lines, landed_date="CAST(landed_at AS date)").groupBy(
            *DAILY_COUNT_KEYS
        ),
        line_count="count(*)",
        mapped_lines=f"count_if({IS_MAPPED})",
        rejected_lines=f"count_if(NOT {IS_MAPPED})",
        lines_with_duration=f"count_if({IS_MAPPED} AND duration_seconds IS NOT NULL)",
        first_event_time="min(event_time)",
        last_event_time="max(event_time)",
    )
