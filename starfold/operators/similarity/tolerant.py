"""Approximate top-k rater search. Results are near-optimal, but their scores are exact."""

from pyspark.sql import Column, DataFrame

from starfold.operators.similarity.kernels import SearchSpec
from starfold.operators.similarity.search import RaterIndex, PartitionSizes

# Approximate results depend on the wave and section sizes, so these are fixed as part of the
# algorithm. The first wave has a few dozen raters, and pruning applies to all later waves.
_LAYOUT = PartitionSizes(block=1 << 12, section=1 << 9)


class ApproximateRaterIndex(RaterIndex):
    """An index whose results score within ``tolerance`` of the exact results at the same rank.

    All ratings are indexed. A section is pruned for a user only if its bound shows that none of
    its raters could beat the user's k-th best score by more than the tolerance.
    """

    def __init__(
        self,
        vectors: DataFrame,
        tolerance: float,
        sizes: PartitionSizes = PartitionSizes(),
    ):
        self._tolerance = tolerance
        super().__init__(vectors, sizes, _LAYOUT)

    def _is_needed(self, section: Column, spec: SearchSpec, floor: Column) -> Column:
        # With fewer than k results any score qualifies, so the tolerance doesn't apply.
        has_k_results = (floor > spec.lowest_score).cast("int")
        return super()._is_needed(
            section, spec, floor + self._tolerance * has_k_results
        )
