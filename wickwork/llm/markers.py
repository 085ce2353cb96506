"""Validation of the control strings that delimit the parts of a training text."""

from collections.abc import Sequence
from itertools import permutations, product


def validate_markers(markers: Sequence[str]) -> None:
    """Raise ``ValueError`` if markers can overlap or contain one another, which would make parsing ambiguous."""
    is_nested = any(inner in outer for inner, outer in permutations(markers, 2))
    suffixes = [marker[start:] for marker in markers for start in range(1, len(marker))]
    if is_nested or any(
        marker.startswith(suffix) for marker, suffix in product(markers, suffixes)
    ):
        raise ValueError(
            f"markers must be distinct, not empty and unable to overlap: {list(markers)}"
        )
