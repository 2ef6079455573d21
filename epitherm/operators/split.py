"""Reproducible stratified train/test splits, folds and class weights.

Every row gets a random sort key (``draw``), a seeded 64-bit hash of its record ID. The hash is
collision-free on integers, so sort keys never tie, and they do not depend on row order or storage layout.
A split is then one boundary per class: finding it takes a few narrow scans, and applying it is a projection.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitherm.columns import LABEL, RECORD_ID
from epitherm.errors import UnusableDataError
from epitherm.operators.order_statistics import Bracket, find_values_at_ranks

TEST_FRACTION = 0.3
SEED = 42

ClassSizes = Mapping[int, int]


def random_sort_key(seed: int) -> Column:
    """Return a deterministic pseudo-random sort key derived from the record ID."""
    return F.xxhash64(F.lit(seed), F.col(RECORD_ID).cast("bigint"))


def _split_name(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")


def _to_exact_fraction(test_fraction: float) -> Fraction:
    if not 0 < test_fraction < 1:
        raise UnusableDataError(
            f"The test share must lie strictly between 0 and 1, not {test_fraction}"
        )
    return Fraction(str(test_fraction))


def lookup_by_class(values: Mapping[int, float | int]) -> Column:
    """Look up the row's class in ``values``, returning null if it has no entry."""
    return F.when(F.col(LABEL) == 1, F.lit(values.get(1))).otherwise(
        F.lit(values.get(0))
    )


def count_rows_by_class(df: DataFrame) -> dict[int, int]:
    """Return the row count of each class present."""
    return dict(sorted(df.groupBy(LABEL).count().collect()))


def compute_test_sizes(
    sizes: ClassSizes, test_fraction: float = TEST_FRACTION
) -> dict[int, int]:
    """Return test row counts per class. The total rounds up, class 1 rounds half up, and class 0 gets the rest."""
    total = sum(sizes.values())
    test_count = math.ceil(total * _to_exact_fraction(test_fraction))
    positives = (2 * test_count * sizes[1] + total) // (2 * total) if 1 in sizes else 0
    return {
        label: positives if label == 1 else test_count - positives for label in sizes
    }


def compute_remaining_sizes(
    sizes: ClassSizes, holdout_sizes: ClassSizes
) -> dict[int, int]:
    """Return the row count of each class after subtracting ``holdout_sizes``."""
    return {label: size - holdout_sizes[label] for label, size in sizes.items()}


def compute_balanced_weights(sizes: ClassSizes) -> dict[int, float]:
    """Return row weights that give every non-empty class the same total weight and preserve the overall sum."""
    nonempty = {label: size for label, size in sizes.items() if size}
    return {
        label: sum(nonempty.values()) / (len(nonempty) * size)
        for label, size in nonempty.items()
    }


@dataclass(frozen=True)
class StratifiedSplit:
    """An exact stratified split. In each class, the rows with the lowest sort keys form the test set.

    The remaining rows are divided, in the same order, into one or more folds. ``fold_starts`` holds
    each fold's first sort key per class.
    """

    seed: int
    test_sizes: ClassSizes
    fold_sizes: Sequence[ClassSizes]
    fold_starts: Sequence[Mapping[int, int]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        test_fraction: float = TEST_FRACTION,
        seed: int = SEED,
        num_folds: int = 1,
    ) -> "StratifiedSplit":
        """Find the split boundaries for labelled rows; fold sizes within a class differ by at most one."""
        sort_keys_df = df.select(LABEL, random_sort_key(seed).alias("draw"))
        class_stats = (
            sort_keys_df.groupBy(LABEL)
            .agg(F.min("draw"), F.max("draw"), F.count("*"))
            .collect()
        )
        brackets = {
            label: Bracket(f"class_{label}", *stats)
            for label, *stats in sorted(class_stats)
        }
        sizes = {label: bracket.size for label, bracket in brackets.items()}
        for label, size in sizes.items():
            if size < 2:
                raise UnusableDataError(
                    f"Class {label} has only one report, too few for a stratified split"
                )

        test_sizes = compute_test_sizes(sizes, test_fraction)
        bounds = {
            label: [
                test_sizes[label] + (size - test_sizes[label]) * i // num_folds
                for i in range(num_folds + 1)
            ]
            for label, size in sizes.items()
        }
        starts = {
            label: ranks[:-1]
            for label, ranks in bounds.items()
            if test_sizes[label] < sizes[label]
        }
        wide_df = sort_keys_df.selectExpr(
            *[f"IF({LABEL} = {label}, draw, NULL) AS class_{label}" for label in (0, 1)]
        )
        keys = find_values_at_ranks(
            wide_df, {brackets[label]: ranks for label, ranks in starts.items()}
        )
        return cls(
            seed,
            test_sizes,
            [
                {label: ranks[i + 1] - ranks[i] for label, ranks in bounds.items()}
                for i in range(num_folds)
            ],
            [
                {
                    label: keys[f"class_{label}", ranks[i]]
                    for label, ranks in starts.items()
                }
                for i in range(num_folds)
            ],
        )

    @classmethod
    def from_dict(cls, data: Mapping) -> "StratifiedSplit":
        """Deserialize a split from parsed JSON, converting string class labels back to integers."""

        def parse_labels(entries: Mapping) -> dict[int, int]:
            return {int(label): value for label, value in entries.items()}

        sizes, starts = (
            [parse_labels(fold) for fold in data[name]]
            for name in ("fold_sizes", "fold_starts")
        )
        return cls(data["seed"], parse_labels(data["test_sizes"]), sizes, starts)

    @property
    def train_sizes(self) -> dict[int, int]:
        """The number of training rows per class."""
        return {
            label: sum(fold[label] for fold in self.fold_sizes)
            for label in self.test_sizes
        }

    def fold(self) -> Column:
        """Return the 1-based fold number for a training row, or 0 for a test row."""
        return sum(
            F.when(random_sort_key(self.seed) >= lookup_by_class(starts), 1).otherwise(
                0
            )
            for starts in self.fold_starts
        )

    def is_test(self) -> Column:
        """Return whether the row is in the test set."""
        return self.fold() == 0

    def side(self) -> Column:
        """Return the row's split name, ``train`` or ``test``."""
        return _split_name(self.is_test())


def assign_hash_split(test_fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Assign ``train`` or ``test`` using only a hash of the record ID.

    The proportions are approximate, but a report's assignment is stable as others are added or removed.
    """
    return _split_name(
        random_sort_key(seed)
        < math.floor(2**64 * _to_exact_fraction(test_fraction)) - 2**63
    )
