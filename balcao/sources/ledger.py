"""An append-only, file-based commit log whose latest entry is found without listing the directory."""

import json
from dataclasses import dataclass

from balcao.sources.folders import Folder


@dataclass(frozen=True)
class CommitLog:
    """JSON entries named ``prefix-1.json``, ``prefix-2.json`` and so on. Each is written atomically."""

    folder: Folder
    prefix: str

    def last(self) -> int:
        """Return the latest entry number, or 0 if the log is empty. Uses exponential search, as there are no gaps."""
        latest, step = 0, 1
        while self._has(latest + step):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step if self._has(latest + step) else 0
        return latest

    def read(self, entry_number: int) -> dict:
        return json.loads(self.folder.read_note(self._name(entry_number)))

    def write(self, entry_number: int, entry: dict) -> None:
        self.folder.write_note(self._name(entry_number), json.dumps(entry))

    def append(self, entry: dict) -> None:
        self.write(self.last() + 1, entry)

    def _has(self, entry_number: int) -> bool:
        return (self.folder / self._name(entry_number)).exists()

    def _name(self, entry_number: int) -> str:
        return f"{self.prefix}-{entry_number}.json"
