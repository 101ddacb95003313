"""A fake paginated API that replaces ``urlopen``, so tests need no network access."""

import io
import json
import math
import sys
from collections import Counter
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeService:
    """Serves ``listings``, a mapping from URL path to a list of records.

    ``failures`` maps a page offset to the statuses to return before the page succeeds.
    ``surplus`` is added to the reported total. A ``token`` expires after ``token_uses`` requests.
    """

    def __init__(
        self, listings, failures=None, token=None, surplus=0, token_uses=math.inf
    ):
        self.listings = listings
        self.failures = failures or {}
        self.token = token
        self.surplus = surplus
        self.token_uses = self.uses_left = token_uses
        self.calls = Counter()

    def __call__(self, request, timeout):
        status, payload = self._answer(request)
        body = io.BytesIO(json.dumps(payload).encode())
        if status is None:
            raise ConnectionResetError
        if status >= 400:
            raise HTTPError(request.full_url, status, "refused", None, body)
        return addinfourl(body, None, request.full_url, status)

    def _tokens(self):
        return {"accessToken": self.token, "refreshToken": f"renews {self.token}"}

    def _answer(self, request):
        url = urlsplit(request.full_url)
        if url.path == "/auth/login":
            authenticated = json.loads(request.data)["password"] == "made-up"
            return (200, self._tokens()) if authenticated else (400, {})
        if url.path == "/auth/refresh":
            if (
                json.loads(request.data)["refreshToken"]
                != self._tokens()["refreshToken"]
            ):
                return 403, {}
            self.token, self.uses_left = f"{self.token}+", self.token_uses
            return 200, self._tokens()
        if request.data:
            return 201, {"id": 1, **json.loads(request.data)}
        if self.token and request.get_header("Authorization") != f"Bearer {self.token}":
            return 401, {}
        if not self.uses_left:
            return 401, {}
        self.uses_left -= 1

        query = parse_qs(url.query)
        skip = int(query["skip"][0])
        limit = int(query["limit"][0])
        self.calls[request.full_url] += 1
        for status in self.failures.get(skip, [])[self.calls[request.full_url] - 1 :]:
            return status, {}

        path = url.path.removesuffix("/filter")
        filters = dict(zip(query.get("key", []), query.get("value", [])))
        records = [
            record
            for record in self.listings[path]
            if filters.items() <= record.items()
        ]
        fields = query["select"][0].split(",")
        page = [
            {k: v for k, v in record.items() if k in fields}
            for record in records[skip:][:limit]
        ]
        return 200, {path.split("/")[-1]: page, "total": len(records) + self.surplus}
