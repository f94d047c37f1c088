"""Column expressions that turn typed-in lookup parameters into keys.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs Python on the executors.  Only ASCII digits count
as digits: other scripts' digits are dropped, as Spark cannot cast them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewise.functions.text import strip_outer_space

# The role list used when a lookup names no roles: both the configured default
# (parameter absent) and the built-in one (parameter empty) are this list.
DEFAULT_ROLES = (1, 5, 7, 22, 23, 28, 31, 32)
DEFAULT_BRANCH = 1
COOLDOWN_US = 4_000_000


def ascii_digits(c: Column) -> Column:
    """Every character other than ASCII 0-9 removed; NULL becomes ''."""
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"[^0-9]+", "")


def has_digit(c: Column) -> Column:
    """True when the text holds at least one ASCII digit (NULL gives False)."""
    return F.coalesce(c.rlike("[0-9]"), F.lit(False))


def digits_as_long(digits: Column) -> Column:
    """A digit string read as BIGINT; '' and values too large give NULL."""
    return F.when(digits != "", digits.try_cast("bigint"))


def digits_as_int(digits: Column) -> Column:
    """A digit string read as INT; '' and values too large give NULL."""
    return F.when(digits != "", digits.try_cast("int"))


def branch_id(branch_raw: Column, default: int = DEFAULT_BRANCH) -> Column:
    """The branch parameter typed: its digits as INT, the default when it has none.

    Digits too large for INT give NULL (a branch that matches nothing), never
    the default.
    """
    digits = ascii_digits(branch_raw)
    return F.when(digits == "", F.lit(default)).otherwise(digits.try_cast("int"))


def role_runs(roles_raw: Column) -> Column:
    """Every maximal run of ASCII digits as INT, in order, repeats kept.

    A run too large for INT is a NULL element.  Text without digits gives [].
    """
    runs = F.regexp_extract_all(F.coalesce(roles_raw, F.lit("")), F.lit("([0-9]+)"), 1)
    return F.transform(runs, lambda r: r.try_cast("int"))


def roles_used_default(roles_raw: Column) -> Column:
    """True when the parameter is absent (NULL) or empty, so the default applies."""
    return roles_raw.isNull() | (roles_raw == "")


def role_list(roles_raw: Column, default: tuple[int, ...] = DEFAULT_ROLES) -> Column:
    """The role list of a lookup: the default when absent or empty, else the digit runs."""
    default_array = F.array(*[F.lit(r).cast("int") for r in default])
    return F.when(roles_used_default(roles_raw), default_array).otherwise(role_runs(roles_raw))


def distinct_roles(roles: Column) -> Column:
    """Repeats dropped, ascending, a NULL element (too large) last."""
    return F.array_sort(F.array_distinct(roles))


def client_key(forwarded_for: Column, remote_addr: Column) -> Column:
    """The client a lookup counts against.

    With a non-empty forwarding header it is the text before the first comma,
    trimmed of white space (possibly ''); otherwise the peer address, or
    'unknown' when that is absent or empty.
    """
    trimmed = strip_outer_space(F.substring_index(forwarded_for, ",", 1))
    peer = F.when(remote_addr.isNull() | (remote_addr == ""), F.lit("unknown")).otherwise(remote_addr)
    return F.when(forwarded_for.isNotNull() & (forwarded_for != ""), trimmed).otherwise(peer)


def request_mode(code_raw: Column, barcode_raw: Column) -> Column:
    """'code' if the code has a digit, else 'barcode' if the barcode has one, else 'none'."""
    return (F.when(has_digit(code_raw), F.lit("code"))
            .when(has_digit(barcode_raw), F.lit("barcode"))
            .otherwise(F.lit("none")))


def wait_seconds(gap_us: Column, cooldown_us: int = COOLDOWN_US) -> Column:
    """Seconds shown to a throttled client: floor((cooldown - gap + 0.99 s) / 1 s)."""
    return F.floor((F.lit(cooldown_us) - gap_us + F.lit(990_000)) / F.lit(1_000_000)).cast("int")
