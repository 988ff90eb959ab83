"""Transports that deliver a request body to a receiver.

A transport is any picklable callable that takes a body and returns an HTTP status code. It runs on
the executors and raises ``OSError`` if no response is received.
"""

import hashlib
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException

from pyspark.sql import DataFrame, SparkSession

from growthmill.runtime import register_module_by_value
from growthmill.sources.folders import TaskFileSystem

Transport = Callable[[str], int]

register_module_by_value(__name__)


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Disables redirects, which would reissue a POST as a GET whose 200 looks like a delivery."""

    def redirect_request(self, *_args, **_kwargs):
        return None


@dataclass(frozen=True)
class HttpTransport:
    """Posts each body to a URL."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60

    def __call__(self, body: str) -> int:
        headers = {"Content-Type": "application/json", **self.headers}
        request = urllib.request.Request(
            self.url, body.encode(), headers, method="POST"
        )
        opener = urllib.request.build_opener(_NoRedirectHandler)
        try:
            with opener.open(request, timeout=self.timeout_seconds) as response:
                return response.status
        except urllib.error.HTTPError as http_error:
            return http_error.code
        except HTTPException as error:
            raise ConnectionError(f"unreadable answer from {self.url}") from error


@dataclass(frozen=True)
class Outbox:
    """Writes each body to a shared folder and returns 200, to dry-run a sync without a network.

    Files are named by content hash, so resending a body does not create a duplicate.
    """

    folder: str

    def __call__(self, body: str) -> int:
        content = body.encode()
        content_hash = hashlib.sha256(content).hexdigest()
        with TaskFileSystem().create(f"{self.folder}/{content_hash}.json") as stream:
            stream.write(content)
        return 200

    def bodies(self, spark: SparkSession) -> DataFrame:
        """Return one row for each ``body`` received."""
        return spark.read.text(self.folder, wholetext=True).toDF("body")
