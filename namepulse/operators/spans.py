"""Overlap resolution for text spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def remove_overlapping_spans(ordered_spans: Column) -> Column:
    """Greedily select spans in priority order, dropping any that overlap one already selected.

    The spans are structs with ``first_token`` and ``token_count``.
    """

    def overlaps(left: Column, right: Column) -> Column:
        return (left["first_token"] < right["first_token"] + right["token_count"]) & (
            right["first_token"] < left["first_token"] + left["token_count"]
        )

    def append_if_disjoint(acc: Column, span: Column) -> Column:
        has_overlap = F.exists(acc, lambda other: overlaps(span, other))
        return F.when(has_overlap, acc).otherwise(F.concat(acc, F.array(span)))

    return F.aggregate(ordered_spans, F.slice(ordered_spans, 1, 0), append_if_disjoint)
