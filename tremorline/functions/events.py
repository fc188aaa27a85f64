"""Column expressions for classifying, validating and parsing event fields."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorline.functions.numbers import as_column, finite_or_null, in_range
from tremorline.schema import EventField

MAGNITUDE_RANGE = (-2.0, 10.0)
DEPTH_RANGE_KM = (-10.0, 800.0)


@dataclass(frozen=True)
class ClassificationScale:
    """Labeled buckets defined by ascending boundaries. A value on a boundary falls in the higher bucket."""

    bounds: tuple[float, ...]
    labels: tuple[str, ...]

    def rank(self, value: Column | str) -> Column:
        """Return the zero-based bucket index. Null and NaN match no upper bound, so they get the highest index."""
        value = as_column(value)
        rank = F.when(value < self.bounds[0], 0)
        for index, bound in enumerate(self.bounds[1:], start=1):
            rank = rank.when(value < bound, index)
        return rank.otherwise(len(self.bounds))

    def label(self, rank: Column) -> Column:
        return F.get(F.lit(list(self.labels)), rank)

    def classify(self, value: Column | str, unknown: str | None = None) -> Column:
        """Return the bucket label. Pass ``unknown`` to use a separate label for null and NaN."""
        label = self.label(self.rank(value))
        if unknown is None:
            return label
        return F.when(F.isnull(value) | F.isnan(value), unknown).otherwise(label)


# Standard earthquake categories by magnitude and by depth in km.
MAGNITUDE_SCALE = ClassificationScale(
    (2.0, 4.0, 5.0, 6.0, 7.0, 8.0),
    ("Micro", "Minor", "Light", "Moderate", "Strong", "Major", "Great"),
)
DEPTH_SCALE = ClassificationScale((70.0, 300.0), ("Shallow", "Intermediate", "Deep"))


def has_id() -> Column:
    """Check that ``id`` is neither null nor empty."""
    return F.col("id") != ""


def has_valid_magnitude(min_magnitude: float = MAGNITUDE_RANGE[0]) -> Column:
    """Check that the magnitude is physically possible and at least ``min_magnitude``."""
    return in_range("magnitude", min_magnitude, MAGNITUDE_RANGE[1])


def has_valid_depth() -> Column:
    """Check that the depth is physically possible."""
    return in_range("depth", *DEPTH_RANGE_KM)


def finite_field(field: EventField) -> Column:
    """Return an event field with NaN and infinity replaced by null, for sinks that do not support them."""
    return (
        finite_or_null(field.name).alias(field.name)
        if field.type == "double"
        else F.col(field.name)
    )


def network_key() -> Column:
    """Return the reporting network as a grouping key, coalescing null to an empty string."""
    return F.coalesce("net", F.lit("")).alias("net")


def revision(default: int | None = None) -> Column:
    """Parse ``updated`` as a bigint if it consists of 1 to 18 digits, otherwise return ``default``."""
    updated = F.col("updated")
    return F.when(
        updated.rlike(r"\A[0-9]{1,18}\z"), updated.try_cast("bigint")
    ).otherwise(default)


def split_distinct_items(text: Column | str) -> Column:
    """Split a string like ``,a,b,`` into distinct, trimmed, non-empty items. Null yields an empty array."""
    items = F.split(F.coalesce(text, F.lit("")), ",")
    return F.array_distinct(
        F.array_remove(F.transform(items, lambda item: F.trim(item)), "")
    )
