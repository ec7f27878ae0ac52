"""Readers, schemas and sinks for the review, catalogue and request tables."""

from reviewrec.sources.schemas import PRODUCT_SCHEMA, REQUEST_SCHEMA, REVIEW_SCHEMA
from reviewrec.sources.tables import (
    read_products,
    read_requests,
    read_reviews,
    stage_parquet,
    table_path,
)

__all__ = [
    "PRODUCT_SCHEMA",
    "REQUEST_SCHEMA",
    "REVIEW_SCHEMA",
    "read_products",
    "read_requests",
    "read_reviews",
    "stage_parquet",
    "table_path",
]
