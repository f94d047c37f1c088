"""Cleaning and validation of the raw lookup log, one expression per column.

The log is read as typed text: NULL means a parameter was absent, which
differs from ''.  Redelivered copies share a ``request_id`` and are identical,
so a request counts once after ``dedup_requests``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.identifiers import (
    ascii_digits, branch_id, client_key, digits_as_long, distinct_roles, has_digit,
    request_mode, role_list, roles_used_default,
)

RAW_COLUMNS = ["request_id", "ts_us", "forwarded_for", "remote_addr", "branch_raw",
               "roles_raw", "barcode_raw", "code_raw"]


def dedup_requests(requests: DataFrame) -> DataFrame:
    """Each request_id once.

    Rows sharing a request_id are identical copies, so dropping repeated rows
    drops the copies; ``distinct`` runs as a hash aggregate with map-side
    partial aggregation, where ``dropDuplicates`` on the id would need a
    sort-based aggregate to keep the text columns.
    """
    return requests.distinct()


def clean_identifiers(requests: DataFrame) -> DataFrame:
    """Code, barcode and branch parameters reduced to ASCII digit strings."""
    return requests.select(
        "request_id",
        ascii_digits(F.col("code_raw")).alias("code_digits"),
        ascii_digits(F.col("barcode_raw")).alias("barcode_digits"),
        ascii_digits(F.col("branch_raw")).alias("branch_digits"),
    )


def default_branch(requests: DataFrame) -> DataFrame:
    """The branch of each lookup as INT, the default branch when it names none."""
    return requests.select("request_id", branch_id(F.col("branch_raw")).alias("branch_id"))


def extract_roles(requests: DataFrame) -> DataFrame:
    """The role list of each lookup as ``array<int>``, and whether the default applied."""
    return requests.select(
        "request_id",
        role_list(F.col("roles_raw")).alias("roles"),
        roles_used_default(F.col("roles_raw")).alias("used_default"),
    )


def client_keys(requests: DataFrame) -> DataFrame:
    """The client every logged lookup counts against."""
    return requests.select(
        "request_id", client_key(F.col("forwarded_for"), F.col("remote_addr")).alias("client_key"))


def with_parsed(requests: DataFrame) -> DataFrame:
    """Adds mode, typed code and barcode, branch, role list and status to each row.

    status is 'no_key' without a code or barcode digit, 'invalid' when the
    role list is empty, else 'ok'.  A code always wins over a barcode, even if
    it names nothing; an overflowing code stays 'ok' with a NULL code.
    """
    mode = request_mode(F.col("code_raw"), F.col("barcode_raw"))
    roles = role_list(F.col("roles_raw"))
    return (requests
            .withColumn("mode", mode)
            .withColumn("code", F.when(F.col("mode") == "code", digits_as_long(ascii_digits(F.col("code_raw")))))
            .withColumn("barcode", F.when(F.col("mode") == "barcode", ascii_digits(F.col("barcode_raw"))))
            .withColumn("branch_id", branch_id(F.col("branch_raw")))
            .withColumn("roles", roles)
            .withColumn("status",
                        F.when(F.col("mode") == "none", F.lit("no_key"))
                        .when(F.size(F.col("roles")) == 0, F.lit("invalid"))
                        .otherwise(F.lit("ok")))
            .withColumn("client_key", client_key(F.col("forwarded_for"), F.col("remote_addr")))
            .withColumn("keyed", has_digit(F.col("code_raw")) | has_digit(F.col("barcode_raw"))))


PARSED_COLUMNS = ["request_id", "ts_us", "client_key", "mode", "code", "barcode", "code_digits",
                  "branch_id", "roles", "used_default", "status", "keyed"]


def parse_requests(requests: DataFrame, columns: Iterable[str] = PARSED_COLUMNS) -> DataFrame:
    """Each request once, parsed: client, mode, typed keys, branch, roles, status.

    Copies of a request are identical, so each row is parsed where it lies
    and only the narrow parsed rows are shuffled to drop copies; the long raw
    texts (forwarding chains, pasted codes) never cross the network.
    ``columns`` names the parsed columns to return, request_id among them.
    """
    return (with_parsed(requests)
            .withColumn("code_digits", ascii_digits(F.col("code_raw")))
            .withColumn("used_default", roles_used_default(F.col("roles_raw")))
            .select(*columns)
            .distinct())


def validate_requests(requests: DataFrame) -> DataFrame:
    """Mode, typed key and validity of each distinct request, without running it."""
    return parse_requests(requests).select("request_id", "mode", "code", "barcode", "status")


def intake_rows(requests: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One typed row per request: the clean form every downstream job reads.

    With ``keep_raw`` the raw parameter columns are kept beside the typed ones.
    """
    raw = [c for c in RAW_COLUMNS if c != "request_id"] if keep_raw else []
    return with_parsed(dedup_requests(requests)).select(
        "request_id",
        F.timestamp_micros(F.col("ts_us")).alias("ts"),
        "client_key", "mode", "code", "barcode", "branch_id",
        distinct_roles(F.col("roles")).alias("roles"),
        "status",
        *raw,
    )
