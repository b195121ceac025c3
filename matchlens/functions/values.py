"""Predicates and conversions for match statistics."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Game modes to analyse, and the minimum survival time for a player to count as active.
SQUAD_MODES = ("squad", "squad-fpp")
MIN_SECONDS = 240


def present(name: str) -> Column:
    """Cast the named column to double, converting NaN to null."""
    return F.expr(f"nanvl(CAST(`{name}` AS DOUBLE), NULL)")


def is_complete(features: Iterable[str], nonzero: Iterable[str] = ()) -> Column:
    """Return true if no feature is null or NaN and no ``nonzero`` column is 0."""
    conditions = [f"`{name}` IS NOT NULL AND NOT isnan(`{name}`)" for name in features]
    return F.expr(" AND ".join(conditions + [f"`{name}` <> 0" for name in nonzero]))


def is_squad(game_mode: Column, modes: Iterable[str] = SQUAD_MODES) -> Column:
    """Return true if the game mode exactly matches a squad mode; false otherwise, including for null."""
    return F.coalesce(game_mode.isin(*modes), F.lit(False))


def is_active(
    damage: Column,
    seconds: Column,
    min_damage: float = 0,
    min_seconds: int = MIN_SECONDS,
) -> Column:
    """Return true if the player passes the damage and survival time thresholds; false if either value is missing."""
    return F.coalesce(
        (damage > min_damage) & ~F.isnan(damage) & (seconds >= min_seconds),
        F.lit(False),
    )


def count_below(
    sorted_array: Column, value: Column, max_size: int, inclusive: bool = False
) -> Column:
    """Count the elements of an ascending array below ``value`` (or equal, if ``inclusive``) using binary search."""

    def search_step(count: Column, step: Column) -> Column:
        element = F.get(sorted_array, count + step - 1)
        return F.when(
            element <= value if inclusive else element < value, count + step
        ).otherwise(count)

    steps = [1 << bit for bit in reversed(range(max_size.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), search_step)


def double_array(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal, sent to Spark as one string rather than element by element."""
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def with_expensive_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated only once per row, such as a parsed document or a model score.

    With a plain ``withColumn``, predicate pushdown copies the expression into every filter on the column.
    The ``explode`` generator acts as a pushdown barrier.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))
