"""A page source backed by a paginated JSON API over HTTP."""

import json
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from http import HTTPStatus
from http.client import HTTPException
from typing import Any, Self
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

from postpulse.sources.client import PageRequest
from postpulse.sources.retry import DEFAULT_RETRY_POLICY, PageResponse, RetryPolicy


class ServiceError(RuntimeError):
    """Raised when a request to the service fails."""


@dataclass
class HttpService:
    """A page source that calls ``GET <base_url>/<path>?limit=&skip=&select=``.

    ``path`` may use ``{resource}`` and ``{listing_id}``. With ``users/{listing_id}/{resource}``,
    for instance, each listing is one user's posts. Filtered requests use ``<path>/filter``.

    On a 401 response, the task exchanges its ``refresh_token`` for a new access token at
    ``refresh_path`` and retries once.
    """

    base_url: str
    path: str = "{resource}"
    token: str | None = field(default=None, repr=False)
    timeout: float = 30.0
    opener: Callable[..., Any] = field(default=urlopen, repr=False)
    refresh_token: str | None = field(default=None, repr=False)
    refresh_path: str = "auth/refresh"

    @classmethod
    def from_environment(cls, base_url: str) -> Self:
        """Authenticate with ``POSTPULSE_TOKEN`` or else ``POSTPULSE_USERNAME``, if either is set."""
        service = cls(base_url, token=os.environ.get("POSTPULSE_TOKEN"))
        username = os.environ.get("POSTPULSE_USERNAME")
        if service.token or not username:
            return service
        return service.log_in(username, os.environ.get("POSTPULSE_PASSWORD", ""))

    def __call__(self, request: PageRequest) -> PageResponse:
        response = self._send(Request(self.url(request)))
        if response.status == HTTPStatus.UNAUTHORIZED and self._renew_token():
            return self._send(Request(self.url(request)))
        return response

    def url(self, request: PageRequest) -> str:
        """Build the URL for a page request."""
        path = self.path.format(
            resource=quote(request.resource, ""), listing_id=request.listing_id
        )
        query = {
            "limit": request.limit,
            "skip": request.offset,
            "select": ",".join(request.fields),
        }
        filters = [
            urlencode({"key": k, "value": v}) for k, v in request.filters.items()
        ]
        suffix = "/filter" if filters else ""
        return f"{self._address(path)}{suffix}?{'&'.join([*filters, urlencode(query, safe=',')])}"

    def log_in(self, username: str, password: str, path: str = "auth/login") -> Self:
        """Log in and return a copy holding the tokens. The password is never sent to executors."""
        token, refresh_token = self._obtain(
            path, {"username": username, "password": password}
        )
        return replace(self, token=token, refresh_token=refresh_token)

    def post(
        self,
        path: str,
        payload: Mapping[str, Any],
        retry: RetryPolicy = DEFAULT_RETRY_POLICY,
    ) -> dict[str, Any]:
        """POST a JSON payload, such as a login or a new account, and return the parsed response."""
        headers = {"Content-Type": "application/json"}
        request = Request(self._address(path), json.dumps(payload).encode(), headers)
        *_, response = retry.attempts(lambda: self._send(request))
        if response.status not in range(200, 300):
            raise ServiceError(f"{path} ended with status {response.status}")
        return json.loads(response.body)

    def _renew_token(self) -> bool:
        """Try to refresh the access token and return whether it succeeded."""
        if not self.refresh_token:
            return False
        try:
            tokens = self._obtain(
                self.refresh_path, {"refreshToken": self.refresh_token}
            )
        except (ServiceError, json.JSONDecodeError):
            return False
        self.token, self.refresh_token = tokens
        return True

    def _obtain(
        self, path: str, credentials: Mapping[str, str]
    ) -> tuple[str, str | None]:
        """Exchange ``credentials`` for an access token and the new or existing refresh token."""
        response = replace(self, token=None).post(path, credentials)
        if not response.get("accessToken"):
            raise ServiceError(f"the answer to {path} holds no access token")
        return (
            response["accessToken"],
            response.get("refreshToken") or self.refresh_token,
        )

    def _address(self, path: str) -> str:
        return f"{self.base_url.rstrip('/')}/{path}"

    def _send(self, request: Request) -> PageResponse:
        if self.token:
            request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            try:
                response = self.opener(request, timeout=self.timeout)
            except HTTPError as error:
                response = error
            with response:
                return PageResponse(
                    response.status, response.read().decode(errors="replace")
                )
        except (OSError, HTTPException):
            return PageResponse(None)
