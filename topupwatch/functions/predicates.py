"""Predicates that classify log records and validate them for reporting.

Predicates operate on the decoded log, whose column names match the JSON keys.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, when

from topupwatch.functions.numbers import as_column, parse_fee, is_valid_fee
from topupwatch.functions.reuse import built_once
from topupwatch.functions.times import is_valid_time, starts_with_valid_time

# The platform's two business services and its success result code.
NOTIFICATION_SERVICE = "reChargeNotifyReq"
REQUEST_SERVICE = "sendRechargeReq"
SUCCESS_CODE = "0000"


def is_service(name: str, exact: bool = False) -> Column:
    """Check whether ``serviceName`` matches ``name``, ignoring ASCII case unless ``exact`` is set."""
    service = F.col("serviceName")
    if exact:
        return service == name
    # The cheap equality and length checks short-circuit the regex for nearly every row.
    return (service == name) | (
        (octet_length(service) == len(name)) & service.rlike(rf"(?i)\A\Q{name}\E\z")
    )


def interface_ok() -> Column:
    """Check whether the interface call succeeded. Interface errors count as neither orders nor failures."""
    return F.col("interFacRst") == SUCCESS_CODE


def succeeded() -> Column:
    """Check whether the business result is the success code."""
    return F.col("bussinessRst") == SUCCESS_CODE


def failed() -> Column:
    """Check whether the business result is a non-success code, including an empty string."""
    return F.col("bussinessRst") != SUCCESS_CODE


def non_empty(col: Column | str) -> Column:
    """Check whether the string is neither null nor empty."""
    return as_column(col) != ""


@built_once
def is_accepted_notification(exact_case: bool = False) -> Column:
    """Check whether the record is a notification with valid values in all fields the reports require."""
    return (
        is_service(NOTIFICATION_SERVICE, exact_case)
        & is_valid_time("receiveNotifyTime")
        & _is_valid_record()
    )


@built_once
def is_accepted_request() -> Column:
    """Check whether the record is a request with valid values in all fields the reports require."""
    return is_service(REQUEST_SERVICE) & _is_valid_record()


@built_once
def is_accepted() -> Column:
    """Check whether the record is an accepted request or notification."""
    is_notification_with_valid_time = is_service(NOTIFICATION_SERVICE) & is_valid_time(
        "receiveNotifyTime"
    )
    return (
        is_service(REQUEST_SERVICE) | is_notification_with_valid_time
    ) & _is_valid_record()


@built_once
def earned_fee() -> Column:
    """Return the fee for accepted, successful notifications and null for all other records."""
    return when(succeeded() & is_accepted_notification(), parse_fee("chargefee"))


@built_once
def reject_reason() -> Column:
    """Return the reason code of the first failed validation check, or null if none fails.

    Other services and interface errors are not rejected because no report reads them. Only required
    fields are validated, so requests need no notification time and failures need no fee.
    Requires the ``province`` column from the province lookup.
    """
    return (
        when(F.col("malformed"), "malformed_json")
        .when(F.col("serviceName").isNull(), "missing_field")
        .when(~(is_service(NOTIFICATION_SERVICE) | is_service(REQUEST_SERVICE)), None)
        .when(F.col("interFacRst").isNull(), "missing_field")
        .when(~interface_ok(), None)
        .when(F.col("bussinessRst").isNull(), "missing_field")
        .when(_not_true(starts_with_valid_time("requestId")), "bad_request_id")
        .when(
            is_service(NOTIFICATION_SERVICE)
            & _not_true(is_valid_time("receiveNotifyTime")),
            "bad_notify_time",
        )
        .when(succeeded() & _not_true(is_valid_fee("chargefee")), "bad_fee")
        .when(F.col("province").isNull(), "unknown_province")
    )


def _is_valid_record() -> Column:
    return (
        interface_ok()
        & F.col("bussinessRst").isNotNull()
        & starts_with_valid_time("requestId")
        & (failed() | is_valid_fee("chargefee"))
    )


def _not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
