"""Detect which source partitions have been written since a derived table was last refreshed."""

from dataclasses import dataclass

from shelftally.sources.tables import TableFolder


@dataclass(frozen=True)
class DerivedTable:
    """Tracks table ``made`` in the ``target`` folder, which a job derives from table ``read`` in the ``source`` folder.

    The write IDs of both tables are checkpointed in the target's ``progress`` under ``key`` and published with it.
    """

    source: TableFolder
    read: str
    target: TableFolder
    made: str
    key: str

    def stale_partitions(self) -> list[str] | None:
        """Return the sorted source partitions written since the last ``note``, or None if a full refresh is needed.

        A full refresh is needed on the first run, after another job has written the derived table, and while either
        table has unpartitioned files, whose changes aren't tracked.
        """
        previous = self.target.progress.get(self.key, {})
        current = self._writes()
        processed_ids = set(previous.get(self.read, ()))
        if (
            processed_ids.isdisjoint(current[self.read])
            or not current[self.made]
            or current[self.made] != previous[self.made]
        ):
            return None
        partitions = self.source.partitions(self.read)
        return sorted(
            value
            for value, paths in partitions.items()
            if not processed_ids.issuperset(map(_parse_write_id, paths))
        )

    def note(self) -> None:
        """Mark the derived table as up to date with the current state of the source."""
        self.target.progress[self.key] = self._writes()

    def _writes(self) -> dict[str, list[str]]:
        return {
            self.read: _list_write_ids(self.source, self.read),
            self.made: _list_write_ids(self.target, self.made),
        }


def _list_write_ids(folder: TableFolder, name: str) -> list[str]:
    return (
        sorted(set(map(_parse_write_id, folder.locations(name))))
        if folder.is_partitioned(name)
        else []
    )


def _parse_write_id(partition: str) -> str:
    return partition.split("/")[-2]
