"""Set similarity measures, computed from set sizes and overlap (intersection size)."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, floor, sqrt, try_divide, when

# Doubles represent every integer below this value exactly.
MAX_EXACT_DOUBLE_INT = float(2**53)
# Wide enough that the product of two counts cannot overflow.
WIDE_INTEGER_TYPE = "decimal(18, 0)"


@dataclass(frozen=True)
class Similarity(ABC):
    """A similarity measure with an inclusive minimum threshold."""

    threshold: float = 0.5

    def __post_init__(self) -> None:
        if not 0.0001 <= self.threshold <= 1:
            raise ValueError(
                f"a threshold lies from 0.0001 to 1, not at {self.threshold}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    @property
    @abstractmethod
    def lowest_jaccard(self) -> float:
        """The minimum Jaccard similarity and set size ratio of a pair that meets the threshold."""

    @staticmethod
    @abstractmethod
    def score(overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Return the similarity score, or null if the denominator is 0."""

    @staticmethod
    @abstractmethod
    def percent(overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Return the exact floor of the percentage similarity of two non-empty sets."""

    def within_reach(
        self, max_overlap: Column, size_a: Column, size_b: Column
    ) -> Column:
        """Return a cheap prefilter that is always true if ``max_overlap`` meets the threshold.

        False positives are allowed.
        """
        return self.met(max_overlap, size_a, size_b)

    @abstractmethod
    def met(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check the threshold with integer arithmetic so that pairs exactly at it are included."""


class Jaccard(Similarity):
    """Jaccard similarity: intersection size divided by union size."""

    @property
    def lowest_jaccard(self) -> float:
        return self.threshold

    @staticmethod
    def score(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return try_divide(overlap, size_a + size_b - overlap)

    @staticmethod
    def percent(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return call_function("div", overlap * 100, size_a + size_b - overlap)

    def met(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        numerator, denominator = self.ratio
        return overlap * (numerator + denominator) >= (size_a + size_b) * numerator


class Cosine(Similarity):
    """Cosine similarity of the sets' binary indicator vectors."""

    @property
    def lowest_jaccard(self) -> float:
        return self.threshold**2

    @staticmethod
    def score(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return try_divide(overlap, sqrt(size_a.cast("double") * size_b))

    @staticmethod
    def percent(overlap: Column, size_a: Column, size_b: Column) -> Column:
        scaled = (overlap * 100).cast(WIDE_INTEGER_TYPE)
        product = size_a.cast(WIDE_INTEGER_TYPE) * size_b.cast(WIDE_INTEGER_TYPE)
        return floor(sqrt(call_function("div", scaled * scaled, product)))

    def within_reach(
        self, max_overlap: Column, size_a: Column, size_b: Column
    ) -> Column:
        numerator, denominator = self.ratio
        return max_overlap >= sqrt(size_a.cast("double") * size_b) * (
            numerator / denominator - 1e-12
        )

    def met(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        numerator, denominator = self.ratio

        def build_operands(data_type: str) -> tuple[Column, Column]:
            scaled = (overlap * denominator).cast(data_type)
            required = (size_a * numerator).cast(data_type) * (size_b * numerator).cast(
                data_type
            )
            return scaled * scaled, required

        actual, required = build_operands("double")
        wide_actual, wide_required = build_operands(WIDE_INTEGER_TYPE)
        return when(required < MAX_EXACT_DOUBLE_INT, actual >= required).otherwise(
            wide_actual >= wide_required
        )


MEASURES: dict[str, type[Similarity]] = {"jaccard": Jaccard, "cosine": Cosine}
