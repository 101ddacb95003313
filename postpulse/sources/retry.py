"""The retry policy for page requests, shared by the page client and the crawl audit."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

OK = 200

# Throttling and server errors are retryable. Dropped connections are not.
THROTTLED = 429
SERVER_ERRORS = range(500, 600)


class PageResponse(NamedTuple):
    """The result of one request attempt. ``status`` is None if the connection dropped."""

    status: int | None
    body: str | None = None

    @property
    def is_transient(self) -> bool:
        """Whether the status indicates a retryable error."""
        return self.status == THROTTLED or self.status in SERVER_ERRORS


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff from ``first_wait`` to ``max_wait`` seconds, up to ``max_attempts``."""

    max_attempts: int = 5
    first_wait: int = 1
    max_wait: int = 10

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("a request needs at least one attempt")

    def waits(self) -> list[int]:
        """Return the delay in seconds before each attempt, starting with 0."""
        backoff = (self.first_wait * 2**retry for retry in range(self.max_attempts - 1))
        return [0, *(min(delay, self.max_wait) for delay in backoff)]

    def attempts(
        self,
        send_request: Callable[[], PageResponse],
        sleep: Callable[[float], None] = time.sleep,
    ) -> Iterator[PageResponse]:
        """Yield each attempt's response, retrying transient errors until attempts are exhausted."""
        for delay in self.waits():
            if delay:
                sleep(delay)
            response = send_request()
            yield response
            if not response.is_transient:
                return


DEFAULT_RETRY_POLICY = RetryPolicy()
