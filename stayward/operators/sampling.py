"""Seeded, label-stratified splits and folds of exact size, without shuffling the rows.

Each row gets a pseudo-random sort key by hashing its key columns. Radix selection finds the cutoffs with
exactly the required number of rows below them, so the assignment is a plain column expression.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
)

from stayward.functions.expressions import DEFAULT_SEED, seeded_hash
from stayward.functions.ordering import with_rank
from stayward.operators.labels import filter_valid_labels
from stayward.roles import ColumnRoles

DEFAULT_FOLDS = 5

_DRAW_BITS, _DIGIT_BITS = 60, 12

type ClassSizes = dict[int, int]


@dataclass
class _StratumCutoff:
    """A sort key cutoff for one label, and the number of additional rows that must fall below it."""

    label: int
    bound: int
    remaining: int


def _count_digits_by_prefix(
    sort_keys_df: DataFrame, shift: int, prefixes: Collection[int]
) -> dict[int, np.ndarray]:
    """Count sort keys by their next radix digit for each prefix, collecting at most 4,096 counts per prefix."""
    counts_df = (
        sort_keys_df.filter(shiftright("draw", shift + _DIGIT_BITS).isin(*prefixes))
        .groupBy(shiftright("draw", shift))
        .count()
    )
    counts = defaultdict(lambda: np.zeros(1 << _DIGIT_BITS, np.int64))
    for leading_digits, count in counts_df.collect():
        prefix, digit = divmod(leading_digits, 1 << _DIGIT_BITS)
        counts[prefix][digit] = count
    return counts


def _build_stratified_assignment(
    df: DataFrame,
    roles: ColumnRoles,
    compute_split_sizes: Callable[[ClassSizes], dict[int, Sequence[int]]],
    salt: str,
    seed: int,
) -> Column:
    """Build an expression for each row's zero-based split index, given each label's row count per split."""
    label = col(roles.label)
    random_bits = shiftrightunsigned(
        seeded_hash(seed, salt, *roles.required_key()), 64 - _DRAW_BITS
    )
    sort_key = shiftleft(label.cast("long"), _DRAW_BITS) + random_bits
    sort_keys_df = df.select(sort_key.alias("draw"))

    shift = _DRAW_BITS - _DIGIT_BITS
    counts = _count_digits_by_prefix(sort_keys_df, shift, (0, 1))
    class_sizes = {
        label_value: int(counts[label_value].sum()) for label_value in sorted(counts)
    }
    cutoffs = [
        _StratumCutoff(label_value, label_value << _DRAW_BITS, rank)
        for label_value, split_sizes in compute_split_sizes(class_sizes).items()
        for rank in accumulate(split_sizes[:-1])
    ]
    pending = [cutoff for cutoff in cutoffs if cutoff.remaining]
    while pending:
        for cutoff in pending:
            cumulative_counts = np.cumsum(counts[cutoff.bound >> (shift + _DIGIT_BITS)])
            digit = int(
                np.searchsorted(cumulative_counts, cutoff.remaining, side="right")
            )
            cutoff.bound += digit << shift
            cutoff.remaining -= int(cumulative_counts[digit - 1]) if digit else 0
        shift -= _DIGIT_BITS
        pending = [cutoff for cutoff in pending if cutoff.remaining and shift >= 0]
        if pending:
            counts = _count_digits_by_prefix(
                sort_keys_df,
                shift,
                {cutoff.bound >> (shift + _DIGIT_BITS) for cutoff in pending},
            )
    return sum(
        (
            ((label == cutoff.label) & (sort_key >= cutoff.bound)).cast("int")
            for cutoff in cutoffs
        ),
        lit(0),
    )


def _allocate_holdout_sizes(class_sizes: ClassSizes, fraction: float) -> ClassSizes:
    """Allocate ``ceil(fraction * n)`` rows across labels by largest remainder, with ties going to the lower label."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"A held-out fraction must lie between 0 and 1, not {fraction}."
        )
    n = sum(class_sizes.values())
    if n == 0:
        return dict(class_sizes)
    n_holdout = math.ceil(fraction * n)
    holdout_sizes = {
        label: n_holdout * size // n for label, size in class_sizes.items()
    }
    labels_by_remainder = sorted(
        class_sizes, key=lambda label: (-(n_holdout * class_sizes[label] % n), label)
    )
    for label in labels_by_remainder[: n_holdout - sum(holdout_sizes.values())]:
        holdout_sizes[label] += 1
    return holdout_sizes


def _require_splittable(class_sizes: ClassSizes) -> ClassSizes:
    if 1 in class_sizes.values():
        raise ValueError(
            f"A label with a single row cannot be split. Rows per label: {class_sizes}"
        )
    return class_sizes


def with_holdout(
    df: DataFrame, roles: ColumnRoles, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the labelled rows, with ``held_out`` true for a stratified sample of ``ceil(fraction * n)`` rows."""

    def compute_split_sizes(class_sizes: ClassSizes) -> dict[int, Sequence[int]]:
        holdout_sizes = _allocate_holdout_sizes(
            _require_splittable(class_sizes), fraction
        )
        return {
            label: (size - holdout_sizes[label], holdout_sizes[label])
            for label, size in class_sizes.items()
        }

    df = filter_valid_labels(df, roles)
    return df.withColumn(
        "held_out",
        _build_stratified_assignment(df, roles, compute_split_sizes, "holdout", seed)
        == 1,
    )


def with_split(
    df: DataFrame,
    roles: ColumnRoles,
    seed: int = DEFAULT_SEED,
    holdout_fraction: float = 0.3,
    test_share: float = 0.5,
) -> DataFrame:
    """Return the labelled rows with ``split_name``: 'train', or 'valid' or 'test' for held-out rows."""

    def compute_split_sizes(class_sizes: ClassSizes) -> dict[int, Sequence[int]]:
        holdout_sizes = _allocate_holdout_sizes(
            _require_splittable(class_sizes), holdout_fraction
        )
        test_sizes = _allocate_holdout_sizes(holdout_sizes, test_share)
        return {
            label: (
                size - holdout_sizes[label],
                holdout_sizes[label] - test_sizes[label],
                test_sizes[label],
            )
            for label, size in class_sizes.items()
        }

    df = filter_valid_labels(df, roles)
    split_index = _build_stratified_assignment(
        df, roles, compute_split_sizes, "split", seed
    )
    return df.withColumn(
        "split_name", get(lit(["train", "valid", "test"]), split_index)
    )


def with_folds(
    df: DataFrame,
    roles: ColumnRoles,
    n_folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the labelled rows with a random ``fold``. Fold sizes differ by at most 1, overall and per label."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")

    def compute_fold_sizes(class_sizes: ClassSizes) -> dict[int, Sequence[int]]:
        offsets = accumulate(class_sizes.values(), initial=0)
        return {
            label: [
                size // n_folds + ((fold - offset) % n_folds < size % n_folds)
                for fold in range(n_folds)
            ]
            for (label, size), offset in zip(class_sizes.items(), offsets, strict=False)
        }

    df = filter_valid_labels(df, roles)
    return df.withColumn(
        "fold",
        _build_stratified_assignment(df, roles, compute_fold_sizes, "folds", seed),
    )


def with_round_robin_folds(
    df: DataFrame, roles: ColumnRoles, n_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Assign the labelled rows to folds round-robin, ordered by label and key: stratified but not randomised."""
    ranked_df = with_rank(
        filter_valid_labels(df, roles),
        [roles.label, *roles.key],
        rank="_rank",
        size="_n",
    )
    return ranked_df.withColumn(
        "fold", ((col("_rank") - 1) % n_folds).cast("int")
    ).drop("_rank", "_n")
