"""A log of small files with gapless sequence numbers from 1, each assigned once even with concurrent writers."""

from __future__ import annotations

from collections.abc import Callable

from lakeferry.storage.location import Location


class SequentialFileLog:
    """An append-only log of numbered files in ``folder``. Files are never modified or deleted, so no listing is needed."""

    def __init__(self, folder: Location, suffix: str) -> None:
        self._folder = folder
        self._suffix = suffix

    def file(self, seq_num: int) -> Location:
        return self._folder / f"{seq_num:010d}{self._suffix}"

    def files(self, start_exclusive: int, end_inclusive: int) -> list[Location]:
        return [
            self.file(seq_num)
            for seq_num in range(start_exclusive + 1, end_inclusive + 1)
        ]

    def last(self, last_known: int = 0) -> int:
        """Return the highest sequence number, or 0, by exponential search from ``last_known`` (0 or an existing entry)."""
        step = 1
        while self.file(last_known + step).exists():
            last_known, step = last_known + step, step * 2
        while (step := step // 2) > 0:
            if self.file(last_known + step).exists():
                last_known += step
        return last_known

    def add(
        self,
        content: bytes,
        last_known: int = 0,
        validate: Callable[[int], None] | None = None,
    ) -> int:
        """Append ``content`` at the next free sequence number and return that number.

        ``validate`` receives the preceding sequence number and can raise to abort the append. If a concurrent
        writer wins the race, it is called again, so no entry can be added between validation and the write.
        """
        while True:
            last_known = self.last(last_known)
            if validate:
                validate(last_known)
            if self.take(last_known + 1, content):
                return last_known + 1

    def take(self, seq_num: int, content: bytes) -> bool:
        """Write ``content`` at ``seq_num``, which must not leave a gap. Return False if another writer claimed it."""
        try:
            self.file(seq_num).write_bytes(content)
        except FileExistsError:
            return False
        return True
