"""A paginated resource stored as JSON Lines files, for archiving and offline use.

Each line is one page. Each file holds a fixed range of pages in a numbered folder, so any page can
be located without listing or scanning other folders. Files are streamed, never fully loaded.
"""

import errno
import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from http import HTTPStatus
from io import BufferedReader
from pathlib import Path
from urllib.parse import urlsplit

from pyarrow import fs

from postpulse.sources.client import PageRequest
from postpulse.sources.retry import OK, PageResponse

FILE_NUMBER = "file"
LAYOUT = "_layout"

_TRANSIENT_ERRNOS = (errno.EAGAIN, errno.EBUSY, errno.EINTR, errno.EIO, errno.ESTALE)
_BUFFER_BYTES = 2**20


@dataclass
class _Cursor:
    """A read position in ``file``: ``page`` is at index ``line``; ``rest`` yields unread lines."""

    file: str
    rest: Iterator[bytes]
    line: int = -1
    page: bytes = b""


@dataclass
class PageFiles:
    """A page source that reads ``write_pages`` output from the absolute path ``folder``."""

    folder: str
    _layouts: dict[str, dict[str, int]] = field(
        default_factory=dict, init=False, repr=False
    )
    _cursor: _Cursor | None = field(default=None, init=False, repr=False)

    def __call__(self, request: PageRequest) -> PageResponse:
        """Read one page, mapping storage errors to the equivalent HTTP status codes."""
        try:
            return self._read(request)
        except FileNotFoundError:
            return PageResponse(HTTPStatus.NOT_FOUND)
        except OSError as error:
            if _is_transient(error):
                return PageResponse(HTTPStatus.SERVICE_UNAVAILABLE, str(error))
            return PageResponse(HTTPStatus.FORBIDDEN, str(error))

    def __getstate__(self) -> dict:
        """Omit the cursor, since an open file can't be pickled. Each task opens its own."""
        return vars(self) | {"_cursor": None}

    def _read(self, request: PageRequest) -> PageResponse:
        root = f"{self.folder}/{request.resource}"
        if root not in self._layouts:
            self._layouts[root] = json.loads(b"".join(_read_folder(f"{root}/{LAYOUT}")))
        layout = self._layouts[root]
        page_index, remainder = divmod(request.offset, layout["page_size"])
        if request.filters or remainder or request.limit != layout["page_size"]:
            return PageResponse(
                HTTPStatus.BAD_REQUEST, "stored pages can't be filtered or cut anew"
            )

        file_index, line_index = divmod(page_index, layout["pages_per_file"])
        file = f"{root}/{FILE_NUMBER}={file_index}"
        # Tasks read pages sequentially, so reuse the cursor unless the previous read failed.
        cursor, self._cursor = self._cursor, None
        if cursor is None or cursor.file != file or cursor.line > line_index:
            cursor = _Cursor(file, _read_folder(file))
        while cursor.line < line_index:
            cursor.line, cursor.page = cursor.line + 1, next(cursor.rest, b"")
            if not cursor.page:
                return PageResponse(HTTPStatus.NOT_FOUND)
        self._cursor = cursor
        return PageResponse(OK, cursor.page.rstrip(b"\r\n").decode())


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Spark-style path or URI to an Arrow file system and path."""
    if urlsplit(location).scheme in ("", "file"):
        return fs.LocalFileSystem(), str(Path(location.removeprefix("file:")).resolve())
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _is_transient(error: OSError) -> bool:
    if (
        isinstance(error, TimeoutError | ConnectionError)
        or error.errno in _TRANSIENT_ERRNOS
    ):
        return True
    # Object store clients raise network errors as a plain OSError with no errno.
    return type(error) is OSError and error.errno is None


def _read_folder(location: str) -> Iterator[bytes]:
    """Yield the lines of a folder's part files, in file name order."""
    filesystem, path = resolve_arrow_path(location)
    entries = filesystem.get_file_info(fs.FileSelector(path))
    for file in sorted(
        entry.path for entry in entries if entry.base_name.startswith("part-")
    ):
        with BufferedReader(
            filesystem.open_input_stream(file), _BUFFER_BYTES
        ) as stream:
            yield from stream
