"""Parse JSON log records into columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, from_json, when

from topupwatch.functions.predicates import NOTIFICATION_SERVICE, REQUEST_SERVICE

# The log's JSON keys, spelled as the platform writes them. Validation reads the core fields.
CORE_FIELDS = (
    "serviceName",
    "interFacRst",
    "bussinessRst",
    "provinceCode",
    "requestId",
    "receiveNotifyTime",
    "chargefee",
)
EXTRA_FIELDS = (
    "orderId",
    "channelCode",
    "clientIp",
    "sysId",
    "prodCnt",
    "shouldfee",
    "startReqTime",
    "endReqTime",
)

_CORRUPT_RECORD_COLUMN = "_unreadable"
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def decode_log(
    raw_df: DataFrame, text_column: str, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Add the core fields, ``extra_fields`` and a ``malformed`` flag to a batch or streaming DataFrame.

    All fields are parsed as strings, so a type mismatch does not affect other fields and a 30-digit
    numeric ID does not lose precision. Input that is not a single JSON object is flagged as
    malformed, with all fields null.
    """
    fields = [*CORE_FIELDS, *extra_fields]
    schema = ", ".join(f"`{name}` string" for name in [*fields, _CORRUPT_RECORD_COLUMN])
    # The explode blocks predicate pushdown, which would otherwise re-parse the JSON for each filter.
    parsed_df = raw_df.withColumn(
        "_record", explode(array(from_json(text_column, schema, _JSON_OPTIONS)))
    )
    is_malformed = (
        col("_record").isNull() | col(f"_record.{_CORRUPT_RECORD_COLUMN}").isNotNull()
    )
    is_well_formed = ~is_malformed
    columns = [
        when(is_well_formed, col("_record")[name]).alias(name) for name in fields
    ]
    return parsed_df.select(*raw_df.columns, is_malformed.alias("malformed"), *columns)


def decode_service(
    raw_df: DataFrame, text_column: str, service: str, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Prefilter rows and apply :func:`decode_log`, for jobs that read only one service's accepted records.

    Parsing dominates the cost of these jobs, and a substring filter drops about half of the rows
    beforehand. All of the service's accepted records are retained, but other rows may remain too.
    """
    return decode_log(
        raw_df.where(_build_service_prefilter(col(text_column), service)),
        text_column,
        extra_fields,
    )


def _build_service_prefilter(text: Column, service: str) -> Column:
    # Any character can be encoded as a \u escape, so rows containing one are always parsed.
    has_unicode_escape = text.contains("\\u")
    if service == NOTIFICATION_SERVICE:
        return text.contains("receiveNotifyTime") | has_unicode_escape
    if service == REQUEST_SERVICE:
        return (
            text.contains(REQUEST_SERVICE)
            | has_unicode_escape
            | text.rlike(f'(?i)"{REQUEST_SERVICE}"')
        )
    raise ValueError(f"No report reads the service {service!r}.")
