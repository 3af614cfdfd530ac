"""Reusable distributed operators: keyed dedup, exact ranks, quantiles, bins."""

from shoplens.operators.dedup import first_per_key
from shoplens.operators.histogram import equal_width_histogram
from shoplens.operators.quantiles import bounded_quantiles, exact_median, ranked_quantiles
from shoplens.operators.scalars import with_scalars
from shoplens.operators.ranking import (
    Sequenced,
    ntile_from_rank,
    rank_bin,
    rank_by_value_buckets,
    sequence_numbers,
)

__all__ = [
    "Sequenced",
    "bounded_quantiles",
    "equal_width_histogram",
    "exact_median",
    "first_per_key",
    "ntile_from_rank",
    "rank_bin",
    "rank_by_value_buckets",
    "ranked_quantiles",
    "sequence_numbers",
    "with_scalars",
]
