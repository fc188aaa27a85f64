"""A staged commit protocol that replaces files without losing or duplicating rows after a crash.

Spark's ``overwrite`` mode deletes before it writes. Here, new files are first written to a hidden
staging directory, which is committed with a single rename. Only then are the new files moved into
place and the old ones moved out. If the job fails in between, the next reader or writer completes the moves.
"""

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError

from tremorline.sources.files import Folder

# Directory for replaced files that this run did not write. It is never read, so a retention policy may purge it.
REPLACED_MARKER = "_replaced"


class StagedFolder(Folder):
    """A directory that supports concurrent appends, but only one job replacing files at a time."""

    @contextmanager
    def change(self, replacing: Collection[str] | None = ()) -> Iterator[Folder]:
        """Yield an empty staging directory. On exit its files replace ``replacing``, or all visible files if None."""
        self.finish_changes()
        commit_id = uuid.uuid4().hex
        staging_name = f"_draft-{commit_id}"
        commit_name = f"_ready-{commit_id}"
        self.note_as_own([staging_name, commit_name])
        try:
            yield (staging_dir := Folder(self.spark, f"{self.path}/{staging_name}/new"))
            replaced_names = list(
                self._outdated_by(staging_dir) if replacing is None else replacing
            )
            if not all(map(self.exists, replaced_names)):
                raise RuntimeError(
                    f"Another job has replaced the same files of {self.path}"
                )
            if replaced_names:
                self.write_text(f"{staging_name}/old.json", json.dumps(replaced_names))
            # Staged files whose destination already exists, such as a second _SUCCESS, are not moved into place.
            self.note_as_own(
                name for name in staging_dir.files() if not self.exists(name)
            )
            self._mark_ready(staging_name, commit_name)
        finally:
            self.discard_if_own(staging_name)
        self._finish(commit_name)

    def finish_changes(self) -> None:
        """Complete any commits left partially applied by an interrupted job."""
        for commit_name in self.names("_ready-*"):
            self._finish(commit_name)

    def _mark_ready(self, staging_name: str, commit_name: str) -> None:
        """Commit the staged change. This rename is the commit point."""
        self.rename(staging_name, commit_name)

    def _finish(self, commit_name: str) -> None:
        self._move_in(f"{commit_name}/new/")
        replaced_names = (
            json.loads(self.read_text(f"{commit_name}/old.json"))
            if self.exists(f"{commit_name}/old.json")
            else []
        )
        for name in [*replaced_names, commit_name]:
            self.discard_if_own(name)
            if self.exists(name):
                trash_path = (
                    f"{REPLACED_MARKER}/{commit_name.removeprefix('_ready-')}/{name}"
                )
                self.create(trash_path.rpartition("/")[0])
                self._move(name, trash_path)

    def _move_in(self, root: str, subdir: str = "") -> None:
        for source in self.names(f"{root}{subdir}*"):
            name = source.removeprefix(root)
            if not self.exists(name):
                self._move(source, name)
            elif self.is_folder(source):
                self._move_in(root, f"{name}/")

    def _move(self, name: str, new_name: str) -> None:
        try:
            self.rename(name, new_name)
        except (OSError, Py4JJavaError):
            # Two jobs may race to complete the same commit. If the source is gone, the other job already moved it.
            if self.exists(name):
                raise

    def _outdated_by(self, staging_dir: Folder, subdir: str = "") -> Iterator[str]:
        for name in self.names(f"{subdir}[!_.]*"):
            yield from (
                self._outdated_by(staging_dir, f"{name}/")
                if staging_dir.exists(name)
                else [name]
            )
