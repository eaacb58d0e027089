"""Reusable DataFrame operators."""

from vaultline.operators.ranking import rank_within
from vaultline.operators.versions import distinct_by_key, newest_per_key

__all__ = ["rank_within", "distinct_by_key", "newest_per_key"]
