"""Popular places as search documents, bulk-indexed with stable ids.

Each (cell, window end, kind) becomes one document of four strings: ``time``
(window end in epoch milliseconds), ``location`` (``lat,lon`` of the cell
centre), ``isStart`` and ``cnt``.  The document id depends only on the key,
so re-sending a window after a retry replaces the document instead of adding
a copy.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX = "nyc-places"
DOC_TYPE = "popular-locations"
BULK_SIZE = 10


def place_documents(places: DataFrame) -> DataFrame:
    """Turn popular-place rows into (key columns, doc_id, time, location, isStart, cnt)."""
    millis = F.unix_millis("window_end")
    kind = F.when(F.col("is_start"), F.lit("start")).otherwise(F.lit("end"))
    return places.select(
        "cell_id",
        "window_end",
        "is_start",
        F.concat_ws("-", F.col("cell_id").cast("string"), millis.cast("string"), kind).alias("doc_id"),
        millis.cast("string").alias("time"),
        F.concat_ws(",", F.col("lat").cast("string"), F.col("lon").cast("string")).alias("location"),
        F.lower(F.col("is_start").cast("string")).alias("isStart"),
        F.col("cnt").cast("string").alias("cnt"),
    )


def bulk_body(docs: Iterable[dict], index: str = INDEX, doc_type: str = DOC_TYPE) -> str:
    """Newline-delimited bulk request: an index action with the id, then the source, per document."""
    lines = []
    for d in docs:
        lines.append(json.dumps({"index": {"_index": index, "_type": doc_type, "_id": d["doc_id"]}}))
        lines.append(json.dumps({k: d[k] for k in ("time", "location", "isStart", "cnt")}))
    return "\n".join(lines) + "\n"


def http_transport(endpoint: str, timeout: float = 30.0) -> Callable[[str], None]:
    """A transport that POSTs bulk bodies to ``<endpoint>/_bulk`` and raises when a document is refused."""

    def send(body: str) -> None:
        request = urllib.request.Request(
            endpoint.rstrip("/") + "/_bulk",
            data=body.encode("utf-8"),
            headers={"Content-Type": "application/x-ndjson"},
            method="POST",
        )
        with urllib.request.urlopen(request, timeout=timeout) as response:
            check_reply(json.load(response))

    return send


def check_reply(reply: dict) -> None:
    """Raise when a bulk reply, which succeeds as a whole, refuses single documents."""
    if reply.get("errors"):
        results = [result for item in reply["items"] for result in item.values()]
        refused = [(r.get("_id"), r["error"]) for r in results if "error" in r]
        raise RuntimeError(f"{len(refused)} documents refused, first: {refused[:1]}")


def index_documents(
    docs: DataFrame,
    transport_factory: Callable[[], Callable[[str], None]],
    batch_size: int = BULK_SIZE,
    index: str = INDEX,
) -> None:
    """Send documents in bulk batches of ``batch_size`` from each partition.

    ``transport_factory`` is called once per partition on the executor and
    returns a function that delivers one bulk body.  Because ids are stable,
    a partition that is retried after a failure re-indexes the same ids.
    """

    def send_partition(rows):
        send = transport_factory()
        batch = []
        for row in rows:
            batch.append(row.asDict())
            if len(batch) >= batch_size:
                send(bulk_body(batch, index))
                batch = []
        if batch:
            send(bulk_body(batch, index))

    docs.select("doc_id", "time", "location", "isStart", "cnt").foreachPartition(send_partition)
