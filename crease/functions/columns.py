"""Column expressions shared by every layer.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Renamed franchises: upper-cased old name -> current name.
TEAM_RENAMES = {
    "GRANITE KINGS XI": "Granite Giants",
    "RIVERSIDE DAREDEVILS": "Riverside Rangers",
    "SUNFIELD ROYALS": "Sunfield Strikers",
}

# Sentinel that stands for a null component of a surrogate key.
KEY_NULL = "__null__"

# Dismissal kinds credited to the bowler.
BOWLER_DISMISSALS = ("bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket")

# The one dismissal kind that does not count as a team wicket.
NOT_A_TEAM_WICKET = "retired hurt"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Spellings of an empty CSV cell in landed payloads: the bare NaN token reads
# back as text either plain or quoted, depending on how it was parsed.
NAN_TEXTS = ("NaN", '"NaN"')


def clean_text(c: Column | str) -> Column:
    """Trimmed text; blank and the CSV placeholder ``NaN`` become null."""
    t = F.trim(col_of(c))
    return F.when((t == "") | t.isin(*NAN_TEXTS), None).otherwise(t)


def nan_null(c: Column | str) -> Column:
    """Text with the CSV placeholder ``NaN`` as null (not trimmed)."""
    t = col_of(c)
    return F.when(~F.trim(t).isin(*NAN_TEXTS), t)


def std_team(c: Column | str, renames: dict[str, str] | None = None) -> Column:
    """Standard team name.

    Trims the name, maps a renamed franchise (compared upper-cased) to its
    current name and otherwise capitalises each space-separated word. Null
    stays null and a blank name gives ``''``.
    """
    renames = TEAM_RENAMES if renames is None else renames
    t = F.trim(col_of(c))
    u = F.upper(t)
    out = F.initcap(t)
    for old, new in renames.items():
        out = F.when(u == F.lit(old), F.lit(new)).otherwise(out)
    return out


def surrogate_key(*cols: Column | str) -> Column:
    """Deterministic opaque key: MD5 of the texts joined by ``-``, nulls as a sentinel."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(KEY_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def whole_number(c: Column | str) -> Column:
    """A JSON number or numeric text as a bigint, rounded half-up; anything else null."""
    return F.trim(col_of(c)).try_cast("decimal(38,0)").try_cast("bigint")


def count_or_zero(c: Column | str) -> Column:
    """Whole-number field of a ball; missing, NaN or non-numeric gives 0."""
    return F.coalesce(whole_number(c), F.lit(0).cast("bigint"))


def flag(c: Column | str) -> Column:
    """JSON boolean (or 0/1 text) read from a string leaf; missing is false."""
    t = F.lower(F.trim(col_of(c)))
    return F.coalesce(
        F.when(t.isin("true", "1", "1.0"), F.lit(True)).when(t.isin("false", "0", "0.0"), F.lit(False)),
        F.lit(False),
    )


def ratio_half_up(num: Column | str, den: Column | str, scale: int) -> Column:
    """num / den rounded half-up (away from zero) to ``scale`` places, exactly.

    Works on whole numbers only, so no binary rounding error can move a
    value across the half-way point. Null when ``den`` is 0 or null.
    """
    n = col_of(num).cast("bigint")
    d = col_of(den).cast("bigint")
    p = 10 ** scale
    a = F.abs(n) * (2 * p) + d
    b = d * 2
    # floor(a / b) in whole numbers: a - pmod(a, b) is an exact multiple of b.
    mag = ((a - F.pmod(a, b)) / b).cast("bigint")
    q = (F.signum(n) * mag) / F.lit(float(p))
    return F.when(d > 0, q.cast("double"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded num / den as a double; null on a zero or null denominator."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def season_year(c: Column | str) -> Column:
    """Leading four-digit year of a season label (``2007/08`` -> 2007), else null."""
    y = F.regexp_extract(col_of(c), r"^(\d{4})", 1)
    return F.when(y != "", y.cast("int"))


def _count_of(items: Column | str, wanted) -> Column:
    """How many elements are ``wanted``; 0 for a null array, whose ``size`` depends on the session's ANSI mode."""
    return F.when(col_of(items).isNotNull(), F.size(F.filter(col_of(items), wanted))).otherwise(0).cast("bigint")


def team_wickets(wickets: Column | str) -> Column:
    """Dismissals on a ball that count against the batting side."""
    return _count_of(wickets, lambda w: w["kind"].isNotNull() & (w["kind"] != NOT_A_TEAM_WICKET))


def bowler_wickets(wickets: Column | str) -> Column:
    """Dismissals on a ball credited to the bowler."""
    kinds = F.array(*[F.lit(k) for k in BOWLER_DISMISSALS])
    return _count_of(wickets, lambda w: F.array_contains(kinds, w["kind"]))


def blank_null(c: Column | str) -> Column:
    """Trimmed text with blank as null."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t != "", t)


def counted_balls(doc: Column) -> Column:
    """Regular-innings balls that the staged ball table keeps, as one flat array."""
    regular = F.filter(doc["innings"], lambda i: ~flag(i["super_over"]))
    overs = F.flatten(F.transform(regular, lambda i: F.filter(F.coalesce(i["overs"], F.array()), lambda o: whole_number(o["over"]).isNotNull())))
    balls = F.flatten(F.transform(overs, lambda o: F.coalesce(o["deliveries"], F.array())))
    return F.filter(balls, lambda d: blank_null(d["batter"]).isNotNull() & blank_null(d["bowler"]).isNotNull())


def innings_balls(innings: Column) -> Column:
    """Balls of one innings that the staged ball table keeps, in document order."""
    overs = F.filter(F.coalesce(innings["overs"], F.array()), lambda o: whole_number(o["over"]).isNotNull())
    balls = F.flatten(F.transform(overs, lambda o: F.coalesce(o["deliveries"], F.array())))
    return F.filter(balls, lambda d: blank_null(d["batter"]).isNotNull() & blank_null(d["bowler"]).isNotNull())
