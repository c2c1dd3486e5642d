"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never move rows through Python.  Timestamps are
``timestamp_ntz`` throughout: the feeds carry local wall-clock time with no
zone, and no result may depend on the session time zone.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Valid timestamp text after trimming: a full date-time or a bare date.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"

SECONDS_PER_DAY = 86400

# English category name -> Portuguese display label used by the dominant
# category vote; the reference report's 33 entries, in its order.
CATEGORY_LABELS_PT: dict[str, str] = {
    "toys": "Brinquedos",
    "sports_leisure": "Esporte e Lazer",
    "telephony": "Telefonia",
    "furniture_decor": "Móveis e Decoração",
    "housewares": "Utilidades Domésticas",
    "bed_bath_table": "Cama, Mesa e Banho",
    "health_beauty": "Beleza e Saúde",
    "computers_accessories": "Informática e Acessórios",
    "watches_gifts": "Relógios e Presentes",
    "auto": "Automotivo",
    "perfumery": "Perfumaria",
    "baby": "Bebês",
    "stationery": "Papelaria",
    "garden_tools": "Ferramentas de Jardim",
    "fashion_bags_accessories": "Bolsas e Acessórios",
    "cool_stuff": "Diversos",
    "pet_shop": "Pet Shop",
    "office_furniture": "Móveis de Escritório",
    "consoles_games": "Games e Consoles",
    "audio": "Áudio",
    "electronics": "Eletrônicos",
    "food_drink": "Alimentos e Bebidas",
    "small_appliances": "Eletroportáteis",
    "fashion_shoes": "Calçados",
    "luggage_accessories": "Malas e Acessórios",
    "home_appliances": "Eletrodomésticos",
    "home_construction": "Construção",
    "construction_tools_construction": "Ferramentas de Construção",
    "books_general_interest": "Livros",
    "air_conditioning": "Ar-Condicionado",
    "musical_instruments": "Instrumentos Musicais",
    "fashion_male_clothing": "Moda Masculina",
    "kitchen_dining_laundry_garden_furniture": "Móveis de Cozinha",
}

# Delay band labels of the three delay/satisfaction reports.
BANDS_FRACTIONAL = ("No prazo ou adiantado", "Atraso 1-5 dias", "Atraso > 5 dias")
BANDS_WHOLE_DAYS = ("No prazo/adiantado", "Atraso 1-5 dias", "Atraso > 5 dias")
BANDS_BY_ORDER = ("No prazo", "Atraso 1-5 dias", "Atraso > 5 dias")

# RFM segment names, in rule order.
SEG_CHAMPIONS = "Campeões"
SEG_HIGH_VALUE = "Alto valor"
SEG_RECENT = "Clientes recentes"
SEG_AT_RISK = "Em risco"
SEG_HIBERNATING = "Hibernando"
SEG_MIDDLE = "Intermediários"

DELIVERED = "delivered"


def col(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: "Column | str") -> Column:
    """Parse timestamp text; anything but a real date or date-time is NULL.

    The text is trimmed and must read ``YYYY-MM-DD HH:MM:SS`` or
    ``YYYY-MM-DD`` (midnight).  ``try_cast`` then rejects impossible dates
    such as 30 February, so junk never raises under ANSI mode.
    """
    t = F.trim(col(c))
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def is_bad_timestamp(c: "Column | str") -> Column:
    """True for non-NULL text that :func:`parse_timestamp` turns into NULL."""
    return col(c).isNotNull() & parse_timestamp(c).isNull()


def seconds_between(later: "Column | str", earlier: "Column | str") -> Column:
    """Exact elapsed seconds (with microseconds) between two ``timestamp_ntz``.

    Subtracting gives a day-time interval, whose cast to decimal is its
    length in seconds; unlike ``timestampdiff`` or ``unix_seconds`` it applies
    no session zone, so a daylight-saving change never alters the result.
    """
    return (col(later) - col(earlier)).cast("decimal(20,6)")


def epoch_seconds(time: "Column | str") -> Column:
    """Whole seconds since 1970 of a ``timestamp_ntz``, in any session zone."""
    return F.floor(seconds_between(time, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))).cast("bigint")


def from_epoch_seconds(seconds: "Column | str") -> Column:
    """The ``timestamp_ntz`` that :func:`epoch_seconds` turned into a number."""
    since = F.make_dt_interval(secs=col(seconds).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def whole_days(later: "Column | str", earlier: "Column | str") -> Column:
    """Elapsed whole days, rounded toward minus infinity (12 h early is -1)."""
    return F.floor(seconds_between(later, earlier) / SECONDS_PER_DAY).cast("bigint")


def fractional_days(later: "Column | str", earlier: "Column | str") -> Column:
    """Elapsed days with the fraction, as a double."""
    return (seconds_between(later, earlier) / SECONDS_PER_DAY).cast("double")


def fractional_hours(later: "Column | str", earlier: "Column | str") -> Column:
    return (seconds_between(later, earlier) / 3600).cast("double")


def plus_days(ts: "Column | str", days: int) -> Column:
    """Add whole days and keep the time of day."""
    return col(ts) + F.make_dt_interval(F.lit(days))


def year_month(ts: "Column | str") -> Column:
    """``YYYY-MM`` of a ``timestamp_ntz``; the cast to text is zone-free."""
    return F.substring(col(ts).cast("string"), 1, 7)


def money(c: "Column | str") -> Column:
    """Money stored as a double with two decimals, as an exact decimal."""
    return col(c).cast("decimal(18,2)")


def money_total(c: "Column | str") -> Column:
    """Cast a money sum to the reports' ``decimal(38,2)``."""
    return col(c).cast("decimal(38,2)")


def humanize_label(c: "Column | str") -> Column:
    """Underscores to spaces, then title case.

    A letter is upper case when the character before it is not a letter and
    lower case otherwise, so ``3d_printing`` reads ``3D Printing`` and
    ``e-readers`` reads ``E-Readers``.  The text is cut into runs of letters
    and runs of other characters; ``initcap`` capitalises each letter run.
    """
    spaced = F.regexp_replace(col(c), "_", " ")
    runs = F.regexp_extract_all(spaced, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(col(c).isNotNull(), F.array_join(F.transform(runs, F.initcap), ""))


def translate_label(c: "Column | str", labels: dict[str, str] | None = None) -> Column:
    """Display label of an English category name.

    The dictionary's value when it has the name, otherwise the humanized
    name; NULL stays NULL.
    """
    labels = CATEGORY_LABELS_PT if labels is None else labels
    if not labels:
        return humanize_label(c)
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, col(c)), humanize_label(c))


def band(
    x: "Column | str",
    labels: tuple[str, str, str],
    null_in_last: bool = False,
    on_time_max: float = 0,
    short_max: float = 5,
) -> Column:
    """Label a delay: <= on_time_max, <= short_max, or above.

    With ``null_in_last`` a NULL delay falls into the last band, as in the
    per-order delay report; otherwise it stays NULL.
    """
    x = col(x)
    expr = F.when(x <= on_time_max, labels[0]).when(x <= short_max, labels[1])
    if null_in_last:
        return expr.otherwise(labels[2])
    return expr.when(x.isNotNull(), labels[2])


def rfm_segment(r: "Column | str", m: "Column | str") -> Column:
    """First matching rule on the recency and monetary scores.

    A NULL score fails every test, so it ends in the last segment.
    """
    r, m = col(r), col(m)
    return (
        F.when((r >= 4) & (m >= 4), SEG_CHAMPIONS)
        .when(m >= 4, SEG_HIGH_VALUE)
        .when(r >= 4, SEG_RECENT)
        .when((r <= 2) & (m >= 3), SEG_AT_RISK)
        .when(r <= 2, SEG_HIBERNATING)
        .otherwise(SEG_MIDDLE)
    )


def int_div(a: "Column | str", b: "Column | str") -> Column:
    """Exact floor division of non-negative integers; NULL when b is 0."""
    a, b = col(a).cast("bigint"), col(b).cast("bigint")
    return F.when(b != 0, ((a - F.pmod(a, b)) / b).cast("bigint"))


def ratio_half_up(num: "Column | str", den: "Column | str", places: int = 2, scale: int = 1) -> Column:
    """``round(scale * num / den, places)`` half up, exactly, as a double.

    For non-negative integer counts; the quotient is formed in integer units
    of 10^-places so no binary rounding happens before the final step.
    NULL when ``den`` is 0.
    """
    unit = 10**places
    num, den = col(num).cast("bigint"), col(den).cast("bigint")
    hundredths = int_div(2 * unit * scale * num + den, 2 * den)
    return (hundredths / unit).cast("double")


def decimal_half_up(c: "Column | str", places: int = 2) -> Column:
    """Round a decimal half up and keep two places as ``decimal(38,2)``."""
    return F.round(col(c), places).cast("decimal(38,2)")


def decimal_ratio(num: "Column | str", den: "Column | str", places: int = 2) -> Column:
    """``num / den`` rounded half up to ``places``; NULL when ``den`` is 0.

    The division is done at scale 10 above the target, so the rounding to
    ``places`` sees the exact digits it needs for money totals.
    """
    n = col(num).cast("decimal(38,12)")
    d = col(den).cast("decimal(38,0)")
    return F.when(d != 0, F.round(n / d, places)).cast("decimal(38,2)")


def percent(num: "Column | str", den: "Column | str") -> Column:
    """``100 * num / den`` as a double, NULL when the denominator is 0."""
    return F.try_divide(col(num).cast("double") * 100.0, col(den).cast("double"))


def format_millions(v: "Column | str", places: int = 2) -> Column:
    """Money in millions with a decimal comma: ``R$ 1,42 mi``.

    The value / 1e6 is rounded half to even on its binary double, as a
    Python format string does, with no thousands grouping.
    """
    pattern = "0." + "0" * places if places else "0"
    num = F.call_function("format_number", col(v).cast("double") / 1e6, F.lit(pattern))
    return F.concat(F.lit("R$ "), F.translate(num, ".", ","), F.lit(" mi"))


def format_count(n: "Column | str") -> Column:
    """A whole number with a comma before each group of three digits."""
    return F.format_number(col(n).cast("bigint"), 0)


def format_decimal(v: "Column | str", places: int = 2) -> Column:
    pattern = "0." + "0" * places if places else "0"
    return F.call_function("format_number", col(v).cast("double"), F.lit(pattern))


def format_percent(p: "Column | str", places: int = 0) -> Column:
    return F.concat(format_decimal(p, places), F.lit("%"))


@F.pandas_udf(StringType())
def _decompose(text: pd.Series) -> pd.Series:
    return text.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")


def without_accents(c: "Column | str") -> Column:
    """Text with its letters taken apart from their accents, and these dropped.

    Spark has no function that decomposes characters.  Only text with characters
    beyond ASCII goes to Python; for all other rows it gets a null."""
    text = col(c)
    beyond = text.rlike(r"[^\x00-\x7F]")
    return F.coalesce(F.regexp_replace(_decompose(F.when(beyond, text)), r"\p{M}+", ""), text)


def fold_town(c: "Column | str") -> Column:
    """Town name for grouping: trimmed, single-spaced, lower case, no accents.
    Composed and decomposed forms of a name are the same."""
    return without_accents(F.lower(F.regexp_replace(F.trim(col(c)), " +", " ")))
