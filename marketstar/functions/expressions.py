"""Column-level building blocks: exact rounding, text cleaning, bands and calendar keys.

Every function maps Columns to a Column made only of built-in Spark expressions, so
whole-stage code generation keeps them in the JVM and Catalyst can fold and push them.
Thresholds and labels are parameters with the warehouse's defaults.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str

# Brazilian federal units per macro-region, as the region column reports them.
STATE_REGIONS: Mapping[str, Sequence[str]] = {
    "Southeast": ("SP", "RJ", "MG", "ES"),
    "South": ("PR", "SC", "RS"),
    "Central-West": ("DF", "GO", "MT", "MS"),
    "Northeast": ("BA", "SE", "AL", "PE", "PB", "RN", "CE", "PI", "MA"),
    "North": ("AM", "RR", "AP", "PA", "TO", "RO", "AC"),
}

# Order status descriptions of the status dimension; other statuses are 'Unknown status'.
ORDER_STATUS_DESCRIPTIONS: Mapping[str, str] = {
    "delivered": "Order delivered to customer",
    "shipped": "Order shipped but not yet delivered",
    "processing": "Order being processed",
    "canceled": "Order canceled",
    "invoiced": "Order invoiced",
    "unavailable": "Order unavailable",
    "approved": "Order approved",
    "created": "Order created",
}

MICROS_PER_DAY = 86_400_000_000

# Splits text into alternating runs of letters/digits and of anything else.
_WORD_PIECES = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def col_(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- exact arithmetic

def ratio(num: ColumnOrName, den: ColumnOrName, places: int,
          num_scale: int = 2, den_scale: int = 0) -> Column:
    """num / den rounded half away from zero to `places`; NULL when den is 0 or NULL.

    Both sides become decimal(20, scale) before dividing, so the quotient keeps at
    least 18 places and the final HALF_UP rounding is exact. Spark's avg would round
    to 6 places first and could round twice.
    """
    n = col_(num).cast(DecimalType(20, num_scale))
    d = col_(den).cast(DecimalType(20, den_scale))
    return F.when(d != 0, F.round(n / d, places)).cast(DecimalType(18, places))


def whole_ratio(num: ColumnOrName, den: ColumnOrName, places: int) -> Column:
    """num / den of whole numbers >= 0, rounded half up to `places`, for products of counts that
    outgrow `ratio`: the rounding is an integer division of decimals of up to 38 digits."""
    n, d = col_(num).cast(DecimalType(33, 0)), col_(den).cast(DecimalType(33, 0))
    units = F.call_function("div", n * F.lit(2 * 10 ** places) + d, d * F.lit(2))
    return (units.cast(DecimalType(18, 0)) / F.lit(10 ** places)).cast(DecimalType(18, places))


def exact_mean(c: ColumnOrName, places: int = 2, scale: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL values (of `scale` places), rounded half up."""
    c = col_(c)
    return ratio(F.sum(c), F.count(c), places, num_scale=scale)


def count_when(cond: Column) -> Column:
    """Aggregate: rows where the condition is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def plain_ratio(num: ColumnOrName, den: ColumnOrName, num_scale: int = 0) -> Column:
    """Unrounded quotient as the double nearest its exact value; NULL when den is 0.

    Both sides are scaled to integers (num has `num_scale` places) and divided as
    doubles: integers below 2^53 are exact doubles and IEEE division rounds correctly,
    so the result never depends on summation order or intermediate rounding.
    """
    k = 10 ** num_scale
    n = (col_(num) * F.lit(k)).cast("double")   # exact decimal product, one conversion
    d = col_(den).cast("double") * float(k)     # integer count: no long overflow
    return F.when(d != 0, n / d)


def exact_avg(c: ColumnOrName, scale: int = 2) -> Column:
    """Aggregate: unrounded mean of a decimal column, as the double nearest its exact value."""
    c = col_(c)
    return plain_ratio(F.sum(c), F.count(c), num_scale=scale)


# ---------------------------------------------------------------- text

def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(col_(c), F.lit(" "))


def title_case(c: ColumnOrName) -> Column:
    """Lower-case, then upper-case each letter at the start or after a non-alphanumeric.

    A combining accent is not a letter, so the letter after it starts a word; Spark's
    initcap would only start words after white space.
    """
    pieces = F.regexp_extract_all(F.lower(col_(c)), F.lit(_WORD_PIECES), 0)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(col_(c).isNotNull(), F.array_join(capitalised, ""))


def clean_city(c: ColumnOrName) -> Column:
    return title_case(trim_spaces(c))


def clean_state(c: ColumnOrName) -> Column:
    return F.upper(trim_spaces(c))


def state_to_region(state: ColumnOrName, regions: Mapping[str, Sequence[str]] = STATE_REGIONS,
                    default: str = "Unknown") -> Column:
    """Map a cleaned state code to its region; anything else, NULL included, is `default`."""
    s = col_(state)
    out = None
    for region, states in regions.items():
        cond = s.isin(*states)
        out = F.when(cond, F.lit(region)) if out is None else out.when(cond, F.lit(region))
    return out.otherwise(F.lit(default))


def blank_to(c: ColumnOrName, fallback: ColumnOrName) -> Column:
    """The trimmed value, or `fallback` when it is NULL, empty or only spaces."""
    t = trim_spaces(c)
    return F.coalesce(F.nullif(t, F.lit("")), col_(fallback) if not isinstance(fallback, str)
                      else F.lit(fallback))


def payment_type_clean(c: ColumnOrName) -> Column:
    return F.coalesce(F.nullif(F.lower(trim_spaces(c)), F.lit("")), F.lit("unknown"))


def packed_id(c: ColumnOrName) -> Column:
    """An id in as few bytes as tell it apart, for shuffles: 32 lower-case hexadecimal digits become
    16 bytes; any other text keeps its bytes, and one more if it would have 16 or over."""
    s, digits = col_(c), F.unhex(col_(c))
    text = s.cast("binary")
    return (F.when((F.length(s) == 32) & (F.lower(F.hex(digits)) == s), digits)
            .when(F.octet_length(s) < 16, text)
            .otherwise(F.concat(text, F.lit(".").cast("binary"))))


def unpacked_id(c: ColumnOrName) -> Column:
    """The id that `packed_id` packed."""
    b = col_(c)
    size = F.octet_length(b)
    return (F.when(size == 16, F.lower(F.hex(b))).when(size < 16, b.cast("string"))
            .otherwise(F.substring(b, F.lit(1), size - 1).cast("string")))


def with_packed_ids(df: DataFrame, *ids: str) -> DataFrame:
    return df.withColumns({c: packed_id(c) for c in ids})


def with_unpacked_ids(df: DataFrame, *ids: str) -> DataFrame:
    return df.withColumns({c: unpacked_id(c) for c in ids})


def has_text(c: ColumnOrName) -> Column:
    """True unless NULL or only U+0020 spaces (a lone newline is text)."""
    return F.coalesce(trim_spaces(c) != F.lit(""), F.lit(False))


# ---------------------------------------------------------------- bands and flags

def weight_band(grams: ColumnOrName, light_below: float = 500, medium_below: float = 5000) -> Column:
    g = col_(grams)
    return (F.when(g.isNull(), "Unknown").when(g < light_below, "Light")
            .when(g < medium_below, "Medium").otherwise("Heavy"))


def product_volume(length: ColumnOrName, height: ColumnOrName, width: ColumnOrName) -> Column:
    """Volume in cm3 with a NULL side counted as 0."""
    z = F.lit(0)
    return (F.coalesce(col_(length), z) * F.coalesce(col_(height), z)
            * F.coalesce(col_(width), z)).cast(DecimalType(38, 6))


def size_band(length: ColumnOrName, height: ColumnOrName, width: ColumnOrName,
              small_below: float = 1000, medium_below: float = 10000) -> Column:
    vol = col_(length) * col_(height) * col_(width)
    return (F.when(vol.isNull(), "Unknown").when(vol < small_below, "Small")
            .when(vol < medium_below, "Medium").otherwise("Large"))


def invalid_amount(c: ColumnOrName) -> Column:
    """True when NULL or negative; zero is valid."""
    return F.coalesce(col_(c) < 0, F.lit(True))


def installment_band(n: ColumnOrName) -> Column:
    n = col_(n)
    return (F.when(n.isNull(), "Unknown").when(n == 1, "Single Payment")
            .when(n.between(2, 3), "2-3 Installments").when(n.between(4, 6), "4-6 Installments")
            .otherwise("7+ Installments"))


def review_sentiment(score: ColumnOrName) -> Column:
    s = col_(score)
    return (F.when(s.isNull(), "Unknown").when(s >= 4, "Positive").when(s == 3, "Neutral")
            .otherwise("Negative"))


def order_status_description(status: ColumnOrName,
                             descriptions: Mapping[str, str] = ORDER_STATUS_DESCRIPTIONS) -> Column:
    s = col_(status)
    out = None
    for k, v in descriptions.items():
        out = F.when(s == k, F.lit(v)) if out is None else out.when(s == k, F.lit(v))
    return out.otherwise(F.lit("Unknown status"))


# ---------------------------------------------------------------- time

def elapsed_days(start: ColumnOrName, end: ColumnOrName, places: int = 2) -> Column:
    """Wall-clock days from start to end (no time zone), rounded half away from zero."""
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return ratio(micros, F.lit(MICROS_PER_DAY), places, num_scale=0)


def delivery_flags(delivered: ColumnOrName, estimated: ColumnOrName) -> tuple[Column, Column]:
    """(is_late_delivery, delivery_performance_status) from delivery and estimate times."""
    d, e = col_(delivered), col_(estimated)
    late = d > e
    is_late = F.when(d.isNull(), F.lit(False)).otherwise(F.coalesce(late, F.lit(False)))
    status = (F.when(d.isNull(), "not_delivered")
              .when(F.coalesce(late, F.lit(False)), "delivered_late")
              .otherwise("delivered_on_time"))
    return is_late, status


def date_key(c: ColumnOrName) -> Column:
    """yyyymmdd integer of a date or timestamp; NULL stays NULL."""
    d = col_(c).cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def padded_name(d: ColumnOrName, pattern: str, width: int = 9) -> Column:
    """English month or weekday name right-padded with spaces."""
    return F.rpad(F.date_format(col_(d), pattern), width, " ")


def iso_weekday(d: ColumnOrName) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(col_(d)) + 1).cast("int")


def record_hash(*cols: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the values joined by '|', each NULL taken as ''."""
    return F.md5(F.concat_ws("|", *[F.coalesce(col_(c).cast("string"), F.lit("")) for c in cols]))
