"""Deterministic event ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID4_PATTERN = (
    r"(?i)\A[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
)


def stable_uuid(*parts: Column | str) -> Column:
    """Build a deterministic UUID in version-4 format from the SHA-256 hash of ``parts``.

    A retried task or replayed micro-batch generates the same id, so consumers can deduplicate
    redelivered events. With a random id, a redelivery would look like a new event.
    """
    digest = F.sha2(F.concat_ws("|", *parts), 256)
    return F.regexp_replace(
        digest, r"\A(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-8$4-$5"
    )
