"""Write-intent markers that let writers to different logs detect concurrent commits.

A writer publishes the sequence number it intends to write before reading the other markers. So of any two
writers, at least one sees the other's marker or its committed entry. Markers are not locks and never block.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from lakeferry.storage.location import Location

logger = logging.getLogger(__name__)


class Claim(NamedTuple):
    """An intent to write entry ``number`` to shard ``shelf``. ``rows_folder`` is set if the entry points to its rows."""

    shelf: str
    number: int
    rows_folder: str


class ClaimRegistry:
    """The claim markers in ``folder``. Each is an empty directory named after its claim, so one listing reads all."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    @contextmanager
    def posted(self, claim: Claim) -> Iterator[None]:
        marker = self._folder.fresh("".join(f"{field}-" for field in claim))
        marker.create_folder()
        try:
            yield
        finally:
            try:
                marker.delete()
            except Exception:
                # The entry may already be committed, so a cleanup error must not be reported as a failed write.
                logger.warning(
                    "%s is left behind, and does no harm", marker.path, exc_info=True
                )

    def read(self) -> list[Claim]:
        """Return the claims of active writers, plus any stale claims left by crashed writers."""
        name_parts = (marker.name.split("-") for marker in self._folder.children())
        return [
            Claim(shard_id, int(sequence_number), rows_folder)
            for shard_id, sequence_number, rows_folder, _ in name_parts
        ]
